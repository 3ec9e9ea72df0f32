"""Near-duplicate embeddings, found through spherical caps.

Random directions cut the sphere into overlapping caps.  Two vectors at a small angle nearly always share a cap, so only
vectors of one cap are compared, exactly.  The directions are the sums of one codeword for each half of a vector: a code
of B codewords a half has B * B directions, and those close to a vector are listed from its 2 * B scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edflow.llm.components import components
from edflow.llm.frames import batch, parts, stored

# A vector lies in the caps whose direction scores at most this much below its best one, in standard deviations of a
# score.  At a cosine of 0.98 two vectors then miss each other about once in 50,000 pairs (measured).
MARGIN = 0.35
# Vectors that are compared as one block.  Larger caps are compared block by block.
BLOCK = 1024
# Bytes of vectors in one group of tiles.
GROUP_BYTES = 16_000_000
# Rows of equal vectors are dealt to this many keys.
SPREAD = 256


@lru_cache(maxsize=8)
def _code(size: int, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random rotation of vectors of ``size`` components and codewords for both halves, the same in every task.

    Codewords are the axes of random orthogonal bases and their opposites, which cover a half more evenly than
    independent directions do.
    """
    half = max(16, (size + 1) // 2)
    random = np.random.default_rng([size, words])

    def basis(n):
        return np.linalg.qr(random.normal(size=(n, n)))[0]

    def book():
        bases = [basis(half) for _ in range(math.ceil(words / 2 / half))]
        axes = np.hstack([np.hstack([b, -b]) for b in bases])
        return axes[:, random.permutation(axes.shape[1])[:words]] * math.sqrt(half)

    return basis(2 * half)[:size], book(), book()


def caps(unit: np.ndarray, words: int, margin: float = MARGIN) -> tuple[np.ndarray, np.ndarray]:
    """All caps that hold each of the unit vectors: row and direction number, by row."""
    turn, first, second = _code(unit.shape[1], words)
    turned = unit @ turn
    half = turned.shape[1] // 2
    scores = [turned[:, :half] @ first, turned[:, half:] @ second]
    # How far each codeword stays behind the best one of its half.
    behind = [s.max(axis=1, keepdims=True) - s for s in scores]
    (row, left), (other, right) = (np.nonzero(b <= margin) for b in behind)
    n_right = np.bincount(other, minlength=len(unit))
    many = n_right[row]
    pair = np.repeat(np.arange(len(row)), many)
    at = np.arange(len(pair)) - np.repeat(np.cumsum(many) - many, many) + (np.cumsum(n_right) - n_right)[row[pair]]
    near = behind[0][row[pair], left[pair]] + behind[1][row[pair], right[at]] <= margin
    return row[pair][near], left[pair][near] * words + right[at][near]


def _unit(values: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision, safe for very large and very small components."""
    values = values.astype(np.float64)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _with_caps(words: int, kind: str):
    schema = pa.schema([("node", pa.int64()), ("copies", pa.int64()), ("h1", pa.int64()), ("h2", pa.int64()),
                        ("space", pa.int64()), ("caps", pa.list_(pa.int64())), ("vector", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            vectors = rows.column("embedding")
            length = vectors.value_lengths().fill_null(0).to_numpy()
            values = vectors.flatten().to_numpy(zero_copy_only=False).astype(kind)
            start = np.cumsum(length) - length
            found, raw = [[] for _ in length], [None] * len(length)
            labelled = rows.column("labelled").to_numpy(zero_copy_only=False)
            for size in np.unique(length[length > 0]):
                of_size = np.flatnonzero((length == size) & labelled)
                for some in np.array_split(of_size, math.ceil(len(of_size) / 2048)) if len(of_size) else ():
                    block = values[start[some][:, None] + np.arange(size)]
                    good = np.isfinite(block).all(axis=1) & block.any(axis=1)
                    some, block = some[good], block[good]
                    if not len(some):
                        continue
                    row, cap = caps(_unit(block), words)
                    for i, own, vector in zip(some, np.split(cap, np.searchsorted(row, np.arange(1, len(some)))), block, strict=True):
                        found[i], raw[i] = np.sort(own), vector.tobytes()
            yield batch(schema, *[rows.column(c) for c in ("node", "copies", "h1", "h2", "space")], found, raw)

    return run


def _groups_of_linked(left: np.ndarray, right: np.ndarray, total: int) -> np.ndarray:
    """The least position that each of ``total`` positions reaches through the links."""
    root = np.arange(total)
    while True:
        low = root.copy()
        np.minimum.at(low, left, root[right])
        np.minimum.at(low, right, root[left])
        low = low[low]
        if np.array_equal(low, root):
            return root
        root = low


def _first_shared(cap: int, caps_of: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which of the pairs have no smaller common cap than ``cap``, so that they count here and nowhere else."""
    earlier = [own[: np.searchsorted(own, cap)] for own in caps_of]
    length = np.array([len(e) for e in earlier])
    names, place = np.unique(np.concatenate(earlier), return_inverse=True)
    held = np.zeros((len(earlier), max(1, len(names))), dtype=bool)
    held[np.repeat(np.arange(len(earlier)), length), place] = True
    bits = np.packbits(held, axis=1)
    new = np.empty(len(left), dtype=bool)
    for at in range(0, len(left), 1 << 16):
        part = slice(at, at + (1 << 16))
        new[part] = ~(bits[left[part]] & bits[right[part]]).any(axis=1)
    return new


def _compare_tiles(least_cosine: float, kind: str):
    schema = pa.schema([("node", pa.int64()), ("links", pa.int64()), ("low", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        if not len(rows):
            return
        keys = np.stack([rows.column(c).to_numpy() for c in ("space", "cap", "low_block", "high_block")])
        order = np.lexsort(keys)
        new = np.flatnonzero((np.diff(keys[:, order], axis=1) != 0).any(axis=0)) + 1
        edges = np.concatenate([[0], new, [len(order)]])
        for lo, hi in zip(edges[:-1], edges[1:], strict=True):
            if hi - lo < 2:
                continue
            tile = rows.take(order[lo:hi])
            node, copies, block = (tile.column(c).to_numpy() for c in ("node", "copies", "block"))
            unit = _unit(np.stack([np.frombuffer(v, dtype=kind) for v in tile.column("vector").to_pylist()]))
            _, cap, low_block, high_block = keys[:, order[lo]]
            close = unit @ unit.T >= least_cosine
            close = np.triu(close, 1) if low_block == high_block else close & (block[:, None] == low_block) & (block[None, :] == high_block)
            left, right = np.nonzero(close)
            if not len(left):
                continue
            once = _first_shared(cap, [np.asarray(c) for c in tile.column("caps").to_pylist()], left, right)
            links = np.bincount(left[once], copies[right[once]], len(node)) + np.bincount(right[once], copies[left[once]], len(node))
            linked = np.unique(np.concatenate([left, right]))
            low = _groups_of_linked(left, right, len(node))
            yield batch(schema, node[linked], links[linked].astype(np.int64), node[low[linked]])

    return run


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least_cosine``: (vec_id, n_links, component_id, kept).

    ``vectors`` has vec_id (long), embedding (array of float or double) and label; other columns are ignored.
    ``n_links`` counts the vectors linked directly, equal ones included; ``component_id`` is the least vec_id reachable
    by links, and ``kept`` marks that vector.  Every pair is checked in double precision, so no link is wrong; a pair at
    the limit is missed about once in 50,000, closer ones more rarely.

    Null, empty and zero vectors, those with null or non-finite components, and vectors without a label link with
    nothing.  Vectors of different length are never linked.  A repeated row counts once; rows that give one vec_id
    several vectors or labels get a row each.  Rows without vec_id are left out.

    Equal vectors are compared once for all, and a crowded cap is cut into tiles of two blocks.  A tile returns one row a
    vector, never its pairs: a pair counts only in the first cap that both vectors lie in.
    """
    spark = vectors.sparkSession
    kind = "float32" if vectors.schema["embedding"].dataType.elementType.typeName() == "float" else "float64"
    rows = vectors.where("vec_id is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding",
        *[F.xxhash64(F.lit(k), F.col("label").isNull(), "label", "embedding").alias(f"h{k}") for k in (1, 2)],
    )
    # Equal vectors may be a third of all rows: they are counted, and later told their result, in many parts.
    ids = stored(rows.select("vec_id", "h1", "h2", F.pmod(F.xxhash64("vec_id"), F.lit(SPREAD)).alias("part")).distinct(), "vector-ids")
    in_parts = ids.groupBy("h1", "h2", "part").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    equal = in_parts.groupBy("h1", "h2").agg(F.min("node").alias("node"), F.sum("copies").alias("copies"), F.collect_list("part").alias("parts"))
    different = rows.groupBy("h1", "h2").agg(F.any_value("embedding").alias("embedding"), F.any_value("label").alias("label"))
    different = different.join(equal.drop("parts"), ["h1", "h2"]).select(
        "node", "copies", "h1", "h2", F.xxhash64("label", F.size("embedding")).alias("space"), F.col("label").isNotNull().alias("labelled"), "embedding"
    )

    # About BLOCK / 4 vectors in a cap, if all had one label.
    words = 2 * max(4, math.ceil(math.sqrt(ids.count() / 64) / 2))
    schema = "node long, copies long, h1 long, h2 long, space long, caps array<long>, vector binary"
    placed = stored(different.mapInArrow(_with_caps(words, kind), schema), "vector-caps")
    in_caps = placed.select("node", "space", F.explode("caps").alias("cap"))
    sizes = stored(in_caps.groupBy("space", "cap").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("n")).where("n > 1"), "cap-sizes")
    total = sizes.agg(F.sum(F.col("n") * F.col("blocks"))).first()[0] or 0
    width = placed.agg(F.max(F.length("vector"))).first()[0] or 0

    crowded = in_caps.join(sizes.where("blocks > 1"), ["space", "cap"])
    crowded = crowded.groupBy("node").agg(F.map_from_entries(F.collect_list(F.struct("cap", "blocks"))).alias("crowded"))
    dealt = placed.where("size(caps) > 0").join(crowded, "node", "left").withColumn("cap", F.explode("caps"))
    blocks = F.coalesce(F.try_element_at("crowded", "cap"), F.lit(1).cast("long"))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("node", "cap"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    tiles = dealt.select(
        "node", "copies", "space", "cap", "caps", "vector", "block",
        F.least("block", "other").alias("low_block"), F.greatest("block", "other").alias("high_block"),
    )
    groups = parts(spark, total * (width + 100), GROUP_BYTES)
    group = F.pmod(F.xxhash64("space", "cap", "low_block", "high_block"), F.lit(groups)).alias("group")
    found = tiles.groupBy(group).applyInArrow(_compare_tiles(least_cosine, kind), "node long, links long, low long")
    found = stored(found, "vector-links")

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    component = components(found.where("node <> low").select(F.col("node").alias("a"), F.col("low").alias("b")))
    valid = placed.where("vector is not null").select("node", "h1", "h2")
    result = valid.join(equal.select("h1", "h2", "copies", "parts"), ["h1", "h2"]).join(links, "node", "left").join(component, "node", "left")
    result = result.select(
        "h1", "h2", F.explode("parts").alias("part"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"),
    )
    told = ids.join(result, ["h1", "h2", "part"], "left")
    return told.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def similar_embeddings(spark, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings of the whole table."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
