"""Documents whose sets of word n-grams overlap, found exactly.

Two documents are linked when the Jaccard similarity of their shingle sets reaches a threshold.  Documents that share
one of their rarest shingles become candidates; groups of candidates are compared in tiles of documents of like size,
where the bit counts of hashed bitmaps bound the overlap from above before common members are counted exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edflow.llm.components import components
from edflow.llm.frames import parts, sifted, slice_names, stored
from edflow.llm.words import LOWER, SPACED, split, text_slices

SHINGLE_WORDS = 5
SIMILARITY = Fraction(3, 4)
# Shingles that one task compares at once.  A document counts as so many more, which bounds a tile's pairs as well.
TILE_SHINGLES = 2_000_000
DOCUMENT_SHINGLES = 200
# Bytes of text for each bucket in which shingles are counted.
BUCKET_BYTES = 12_000_000

_CODE = np.uint64((1 << 40) - 1)
_NOWHERE = np.uint32(0xFFFFFFFF)
_INFO = pa.struct([("sizes", pa.list_(pa.int64())), ("ids", pa.list_(pa.int64())), ("digests", pa.binary()), ("many", pa.binary())])
_INFO_SQL = "info struct<sizes: array<long>, ids: array<long>, digests: binary, many: binary>"


def _slice_sets(data: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's distinct shingles; of fewer words than a shingle has, their whole sequence."""
    words = split(data, bounds, SPACED, LOWER)
    grams, _ = words.grams(SHINGLE_WORDS)
    edge = np.concatenate([[0], np.cumsum(words.per_text)])
    for a, b in zip(edge[:-1].tolist(), edge[1:].tolist(), strict=True):
        if b - a >= SHINGLE_WORDS:
            yield np.unique(grams[a : b - SHINGLE_WORDS + 1])
        elif b > a:
            whole = hashlib.blake2b(words.hash[a:b].tobytes(), digest_size=8).digest()
            yield np.frombuffer(whole, dtype=np.uint64)
        else:
            yield words.hash[:0]


def _digest(grams: np.ndarray) -> bytes:
    return hashlib.blake2b(grams.tobytes(), digest_size=16).digest()


def _squeezed(*arrays: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(b"".join(x.tobytes() for x in arrays))


def _loosened(packed: bytes, *kinds: type) -> list[np.ndarray]:
    """Arrays of equal length and the given types that :func:`_squeezed` has packed."""
    raw, at, out = zstandard.decompress(packed), 0, []
    count = len(raw) // sum(np.dtype(k).itemsize for k in kinds)
    for kind in kinds:
        out.append(np.frombuffer(raw, dtype=kind, count=count, offset=at))
        at += out[-1].nbytes
    return out


def _ask(buckets: int):
    """Each slice of documents asks how often its shingles occur in the corpus, by 40-bit codes.

    A code that the slice has once travels with its document's place; one that it has more often travels once, and
    its documents are listed in ``info``.  So a passage that very many documents share doesn't fill one bucket.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = slice_names()
        for rows in batches:
            for row, to, data, bounds in text_slices(rows.column("text")):
                sets = list(_slice_sets(data, bounds))
                sizes = np.array([len(x) for x in sets])
                codes, place = np.concatenate(sets) & _CODE, np.repeat(np.arange(to - row), sizes)
                order = np.argsort(codes)
                codes, place = codes[order], place[order]
                first = np.ones(len(codes), dtype=bool)
                first[1:] = codes[1:] != codes[:-1]
                counts = np.diff(np.append(np.flatnonzero(first), len(codes)))
                many = np.repeat(counts > 1, counts)
                place_or_none = np.where(counts > 1, _NOWHERE, place[first]).astype(np.uint32)
                digests = b"".join(_digest(x) for x in sets)
                info = {"sizes": sizes.tolist(), "ids": rows.column("doc_id").slice(row, to - row).to_pylist(), "digests": digests, "many": _squeezed(codes[many], place[many].astype(np.uint32))}
                codes = codes[first]
                edges = np.searchsorted(codes, (np.arange(buckets + 1, dtype=np.uint64) << np.uint64(40)) // np.uint64(buckets))
                chunk, out = next(names), []
                for k in range(buckets):
                    part = slice(int(edges[k]), int(edges[k + 1]))
                    if edges[k] < edges[k + 1]:
                        gaps = np.diff(codes[part], prepend=np.uint64(0))
                        low, high = (gaps & np.uint64(0xFFFFFFFF)).astype(np.uint32), (gaps >> np.uint64(32)).astype(np.uint8)
                        out.append((k, chunk, _squeezed(low, high, place_or_none[part], counts[part].astype(np.uint32)), None))
                # The slice's own facts go along to a bucket of their own choice and come back with its answers.
                out.append((int(chunk[:6], 16) % buckets, chunk, None, info))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), pa.string(), pa.binary(), _INFO), strict=True)], names=["bucket", "chunk", "packed", "info"])

    return ask


def _answer(table: pa.Table) -> pa.Table:
    """Tell each slice which of its codes occur elsewhere too, and how often."""
    asked = [x and _loosened(x, np.uint32, np.uint8, np.uint32, np.uint32) for x in table["packed"].to_pylist()]
    codes = [x and np.cumsum(x[0].astype(np.uint64) | (x[1].astype(np.uint64) << np.uint64(32)), dtype=np.uint64) for x in asked]
    some = [k for k, x in enumerate(asked) if x]
    replies: list[bytes | None] = [None] * len(asked)
    if some:
        _, at = np.unique(np.concatenate([codes[k] for k in some]), return_inverse=True)
        total = np.bincount(at, weights=np.concatenate([asked[k][3] for k in some])).astype(np.uint32)[at]
        for k, own in zip(some, np.split(total, np.cumsum([len(codes[k]) for k in some])[:-1]), strict=True):
            shared = own > 1
            replies[k] = _squeezed(codes[k][shared], asked[k][2][shared], own[shared])
    return pa.table({"chunk": table["chunk"], "packed": pa.array(replies, pa.binary()), "info": table["info"]})


def _choose(share: Fraction):
    """Describe each document: size and digest of its set, and the keys under which it looks for similar ones.

    Sets that reach the similarity have ``share`` of either in common, so they share one of the rarest
    ``n - ceil(share * n) + 1`` shingles of either.  Shingles that no other document has come first and can't match:
    a document without enough shared ones needs no key.
    """

    def choose(table: pa.Table) -> pa.Table:
        info = next(x for x in table["info"].to_pylist() if x)
        sizes = np.array(info["sizes"], dtype=np.int64)
        replies = [_loosened(x, np.uint64, np.uint32, np.uint32) for x in table["packed"].to_pylist() if x]
        codes, place, total = (np.concatenate([r[k] for r in replies]) if replies else np.zeros(0, np.uint64) for k in range(3))
        many, places = _loosened(info["many"], np.uint64, np.uint32)
        listed = place == _NOWHERE
        order = np.argsort(codes[listed])
        totals = total[listed][order][np.searchsorted(codes[listed][order], many)] if len(many) else total[:0]
        codes, place, total = (np.concatenate([x[~listed], y]) for x, y in ((codes, many), (place, places), (total, totals)))
        shared = np.bincount(place.astype(np.int64), minlength=len(sizes))
        wanted = np.maximum(0, shared - (sizes * share.numerator + share.denominator - 1) // share.denominator + 1)
        wanted[sizes == 0] = 0
        use = wanted[place.astype(np.int64)] > 0
        codes, place, total = codes[use], place[use].astype(np.int64), total[use]
        order = np.lexsort((codes, total, place))
        codes, place = codes[order], place[order]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        first = rank < wanted[place]
        edge = np.concatenate([[0], np.cumsum(wanted)]).astype(np.int32)
        digests = [info["digests"][16 * k : 16 * k + 16] if n else None for k, n in enumerate(info["sizes"])]
        return pa.table({
            "doc_id": pa.array(info["ids"], pa.int64()), "n_shingles": pa.array(sizes), "digest": pa.array(digests, pa.binary()),
            "keys": pa.ListArray.from_arrays(edge, pa.array(codes[first].view(np.int64))),
        })

    return choose


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        for row, to, data, bounds in text_slices(rows.column("text")):
            sets = list(_slice_sets(data, bounds))
            part = rows.select(["doc_id", "digest", "n_docs", "bucket", "tiles"]).slice(row, to - row)
            found = pa.RecordBatch.from_arrays([*part.columns, pa.array([x.tobytes() for x in sets], pa.binary())], names=[*part.schema.names, "grams"])
            # Rows that repeat an id may have another text: only the one that was dealt here counts.
            yield found.filter(pa.array([_digest(x) == y for x, y in zip(sets, part.column("digest").to_pylist(), strict=True)], pa.bool_()))


def _bitmaps(sets: list[np.ndarray], bits: int) -> np.ndarray:
    """One row of ``bits`` bits for each set, a bit set for each hash."""
    out = np.zeros((len(sets), bits // 8), dtype=np.uint8)
    for k, grams in enumerate(sets):
        flags = np.zeros(bits, dtype=np.uint8)
        flags[(grams & np.uint64(bits - 1)).astype(np.int64)] = 1
        out[k] = np.packbits(flags)
    return out.view(np.uint64)


def tile_links(sets: list[np.ndarray], upper: np.ndarray, block: np.ndarray, copies: np.ndarray, share: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """For each set of a tile, how many documents it links to, and a set that stands for all it is connected with.

    ``copies`` says how many documents have the set.  Two sets of the ``upper`` band, or of the same ``block`` (-1 for
    none), meet in another tile and aren't compared, so a pair is counted in one tile only.

    Of two sets with n and m members whose bitmaps differ in d bits, at most (n + m - d) / 2 members are common.
    """
    order = np.argsort([len(x) for x in sets], kind="stable")
    sets, upper, block, copies = [sets[k] for k in order], upper[order], block[order], copies[order]
    size = np.array([len(x) for x in sets])
    start = np.cumsum(size) - size
    bitmap = _bitmaps(sets, 1 << int(np.clip(np.ceil(np.log2(4 * size[-1] + 1)), 8, 16)))
    names, member = np.unique(np.concatenate(sets), return_inverse=True)
    mine = np.zeros(len(names), dtype=np.int32)
    up, down = share.numerator, share.denominator
    links, group = np.zeros(len(sets), dtype=np.int64), np.arange(len(sets))
    for k in range(len(sets) - 1):
        to = int(np.searchsorted(size, size[k] * down // up, side="right"))
        rest = slice(k + 1, to)
        meet = k + 1 + np.flatnonzero(~(upper[rest] & upper[k]) & ((block[rest] != block[k]) | (block[k] < 0)))
        own = member[start[k] : start[k] + size[k]]
        mine[own] = 1
        # Block by block, so that a large tile's differences take little memory.
        for other in np.array_split(meet, len(meet) // 1024 + 1):
            differ = np.bitwise_count(bitmap[other] ^ bitmap[k]).sum(axis=1, dtype=np.int64)
            total = size[other] + size[k]
            # With c common members the union has total - c: c / (total - c) >= share.
            close = other[(total - differ) // 2 * (up + down) >= up * total]
            if not len(close):
                continue
            edge = np.cumsum(size[close]) - size[close]
            at = np.arange(size[close].sum()) + np.repeat(start[close] - edge, size[close])
            both = np.add.reduceat(mine[member[at]], edge)
            linked = close[both * (up + down) >= up * (size[close] + size[k])]
            links[k] += copies[linked].sum()
            links[linked] += copies[k]
            if (group[linked] != group[k]).any():
                joined = np.append(group[linked], group[k])
                group[np.isin(group, joined)] = joined.min()
        mine[own] = 0
    back = np.argsort(order)
    return links[back], order[group][back]


def _compare(share: Fraction):
    def compare(table: pa.Table) -> pa.Table:
        ids, copies = table["doc_id"].to_numpy(), table["n_docs"].to_numpy()
        digests = table["digest"].to_pylist()
        sets = [np.frombuffer(x, dtype=np.uint64) for x in table["grams"].to_pylist()]
        # A repeated row brings its set again: the first stands for all.
        tiles: dict[str, dict[bytes, tuple[int, bool, int]]] = {}
        for k, places in enumerate(table["tiles"].to_pylist()):
            for place in places:
                tiles.setdefault(place["tile"], {}).setdefault(digests[k], (k, place["upper"], place["block"]))
        out = []
        for members in tiles.values():
            rows, upper, block = (np.array(x) for x in zip(*members.values(), strict=True))
            links, hub = tile_links([sets[k] for k in rows], upper, block, copies[rows], share)
            out += [(digests[rows[k]], int(ids[rows[k]]), int(ids[rows[hub[k]]]), int(links[k])) for k in np.flatnonzero(links)]
        kinds = {"digest": pa.binary(), "a": pa.int64(), "b": pa.int64(), "n_links": pa.int64()}
        return pa.table({name: pa.array([x[k] for x in out], kind) for k, (name, kind) in enumerate(kinds.items())})

    return compare


def _tiles(members: DataFrame, share: Fraction) -> DataFrame:
    """Deal the distinct sets of each candidate group to tiles: ``members`` with load, place, tile, upper and block.

    ``members`` has n_shingles and component, the group.  A group is cut into bands of sizes, as wide as the similarity
    lets sizes differ: a tile holds a band and the next, the ``upper`` one.  A band too large for one task is dealt into
    blocks, and each pair of blocks makes a tile, so that every pair of like size meets whatever the size of the group.
    Tiles of a group that fits into one task have the same ``place``, so that its sets travel once.
    """
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / float(np.log(share.denominator / share.numerator)))
    sized = members.withColumn("band", band).withColumn("load", F.col("n_shingles") + DOCUMENT_SHINGLES)
    dealt = sized.withColumn("low", F.explode(F.array("band", F.col("band") - 1)))
    lows = dealt.groupBy("component", "low").agg(F.sum("load").alias("load"))
    groups = lows.groupBy("component").agg(F.sum("load").alias("whole"))
    blocks = lows.select("component", "low", F.when(F.col("load") <= TILE_SHINGLES, 1).otherwise(F.ceil(2 * F.col("load") / TILE_SHINGLES)).cast("long").alias("blocks"))
    own = F.pmod(F.xxhash64("digest"), F.col("blocks"))
    pairs = dealt.join(blocks.join(groups, "component"), ["component", "low"]).withColumn("own", own)
    pairs = pairs.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    tile = F.concat_ws("/", "component", "low", F.least("own", "other"), F.greatest("own", "other"))
    return pairs.select(
        *members.columns, "load", F.when(F.col("whole") <= 2 * TILE_SHINGLES, F.col("component").cast("string")).otherwise(tile).alias("place"),
        tile.alias("tile"), (F.col("band") > F.col("low")).alias("upper"), F.when(F.col("own") == F.col("other"), -1).otherwise(F.col("own")).alias("block"),
    )


def similar_documents(documents: DataFrame, share: Fraction = SIMILARITY) -> DataFrame:
    """Group documents by similarity: (doc_id, n_shingles, component_id, n_links), a row for each row of ``documents``.

    ``documents`` has ``doc_id`` (long) and ``text``.  Words are separated by ASCII white space and compared without
    the case of A-Z; a set holds the distinct runs of 5 words, or the whole text if it has fewer.  Documents link when
    ``share`` of their sets' union is common; ``component_id`` is the least id reachable over links, and ``n_links``
    counts the other rows linked directly.  A document without words, or with a null text or id, links with none and
    keeps its own id.

    Equal sets are collapsed first, so exact copies cost one row however many there are.  Only documents of whose
    shingles ``share`` occur elsewhere look for partners, so a shared passage doesn't make candidates of unlike texts.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    asked = texts.mapInArrow(_ask(parts(documents.sparkSession, n_bytes, BUCKET_BYTES)), f"bucket long, chunk string, packed binary, {_INFO_SQL}")
    answers = asked.groupBy("bucket").applyInArrow(_answer, f"chunk string, packed binary, {_INFO_SQL}")
    described = stored(answers.groupBy("chunk").applyInArrow(_choose(share), "doc_id long, n_shingles long, digest binary, keys array<long>"), "sets")

    filled = described.where("digest is not null and doc_id is not null")
    classes = stored(filled.groupBy("digest").agg(*[F.min(c).alias(c) for c in ("doc_id", "n_shingles", "keys")], F.count("*").alias("n_docs")), "classes")
    keys = classes.select("doc_id", F.explode("keys").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last").select("key", "b")
    candidates = components(keys.join(hubs, "key").select(F.col("doc_id").alias("a"), "b").where("a > b"))

    members = classes.drop("keys").join(candidates.withColumnRenamed("node", "doc_id"), "doc_id")
    dealt = stored(_tiles(members, share), "tiles")
    total, n_dealt = dealt.agg(F.coalesce(F.sum("load"), F.lit(0)), F.count("*")).first()
    bucket = F.pmod(F.xxhash64("place"), F.lit(parts(documents.sparkSession, total, TILE_SHINGLES))).cast("int")
    dealt = dealt.groupBy("doc_id", "digest", "n_docs", bucket.alias("bucket")).agg(F.collect_list(F.struct("tile", "upper", "block")).alias("tiles"))
    where = "doc_id long, digest binary, n_docs long, bucket int, tiles array<struct<tile: string, upper: boolean, block: long>>"
    sets = sifted(texts, dealt, "doc_id", n_dealt).join(dealt, "doc_id").mapInArrow(_sets, f"{where}, grams binary")
    linked = stored(sets.groupBy("bucket").applyInArrow(_compare(share), "digest binary, a long, b long, n_links long"), "linked")

    groups = components(linked.select("a", "b")).withColumnRenamed("node", "doc_id")
    counts = linked.groupBy("digest").agg(F.sum("n_links").alias("n_links"))
    labels = classes.join(groups, "doc_id", "left").join(counts, "digest", "left").select(
        "digest", F.coalesce("component", "doc_id").alias("component"), (F.coalesce("n_links", F.lit(0)) + F.col("n_docs") - 1).alias("n_links")
    )
    found = described.join(labels, "digest", "left")
    known = F.col("doc_id").isNotNull()
    return found.select(
        "doc_id", "n_shingles", F.when(known, F.coalesce("component", "doc_id")).alias("component_id"),
        F.when(known, F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
    )


def near_duplicate_groups(spark, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and its number of links."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
