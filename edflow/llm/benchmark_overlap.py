"""Benchmark passages that leaked into documents, found by winnowed fingerprints.

Of each run of k-gram hashes only the least is kept.  Two texts that share a passage of ``WINDOW`` words choose the
same k-gram inside it, so joining these few fingerprints finds every such passage; each hit is then extended word by
word to its full length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edflow.llm.frames import stored
from edflow.llm.words import ALPHANUMERIC, LOWER, Words, joined, mix, split, text_slices

WINDOW = 10
GRAM = 5
# Bits of the table that tells tasks which fingerprints the benchmark may have: 2 MB whatever the benchmark's size.
FILTER_BITS = 1 << 24

_PRINT = "print long, size int, at int, before int, context string"


def _winnowed(words: Words) -> np.ndarray:
    """Positions of k-grams that are the least of some run of ``WINDOW - GRAM + 1`` k-grams inside one text."""
    grams, _ = words.grams(GRAM)
    run = WINDOW - GRAM + 1
    if len(grams) < run:
        return np.zeros(0, dtype=np.int64)
    least = np.min(np.lib.stride_tricks.sliding_window_view(grams, run), axis=1)
    least[words.text[: len(least)] != words.text[WINDOW - 1 : WINDOW - 1 + len(least)]] = 0
    around = np.pad(least, run - 1)
    return np.flatnonzero(np.max(np.lib.stride_tricks.sliding_window_view(around, run), axis=1) == grams)


def _prints(words: Words, sizes: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Fingerprints: (size, position, hash).  Size 0 marks winnowed k-grams, others every gram of that many words."""
    at = _winnowed(words)
    yield 0, at, words.grams(GRAM)[0][at]
    for size in sizes:
        grams, whole = words.grams(size)
        at = np.flatnonzero(whole)
        yield size, at, mix(grams[at] + np.uint64(size))


def _find(sizes: list[int], wanted: Broadcast | None):
    """Number of words of each text, and its fingerprints with the words that a shared window may reach.

    Without ``wanted`` the texts are benchmark items: a short one gives its whole text as its only fingerprint.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for row, to, data, bounds in text_slices(rows.column("text")):
                words = split(data, bounds, ALPHANUMERIC, LOWER)
                count = words.per_text
                edge = np.concatenate([[0], np.cumsum(count)])
                found = []
                text, place = None, None
                for size, at, prints in _prints(words, sizes):
                    if wanted is not None:
                        slot = prints & np.uint64(FILTER_BITS - 1)
                        hit = wanted.value[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63)) & np.uint64(1) == 1
                    else:
                        hit = count[words.text[at]] == size if size else np.ones(len(at), dtype=bool)
                    at, prints = at[hit], prints[hit]
                    if not len(at):
                        continue
                    if text is None:
                        text, place = joined(words, LOWER)
                        text = text.tobytes()
                    of, reach = words.text[at], WINDOW - GRAM if size == 0 else 0
                    first = np.maximum(at - reach, edge[of])
                    last = np.minimum(at + (size or GRAM) + reach, edge[of + 1])
                    for t, p, a, x, y in zip(of.tolist(), prints.view(np.int64).tolist(), at.tolist(), first.tolist(), last.tolist(), strict=True):
                        found.append((t, {"print": p, "size": size, "at": a - int(edge[t]), "before": a - x, "context": text[place[x] : place[y] - 1].decode()}))
                prints_of: list[list[dict]] = [[] for _ in range(to - row)]
                for t, item in found:
                    prints_of[t].append(item)
                kind = pa.list_(pa.struct([("print", pa.int64()), ("size", pa.int32()), ("at", pa.int32()), ("before", pa.int32()), ("context", pa.string())]))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id").slice(row, to - row), pa.array(count, pa.int64()), pa.array(prints_of, kind)], names=["id", "n_words", "prints"]
                )

    return find


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extend each shared fingerprint to both sides; keep those that reach a whole window."""
    for rows in batches:
        kept, start, stop = [], [], []
        columns = (rows.column(c).to_pylist() for c in ("size", "at", "before", "context", "item_before", "item_context"))
        for k, (size, at, before, context, item_before, item_context) in enumerate(zip(*columns, strict=True)):
            ours, theirs, gram = context.split(" "), item_context.split(" "), size or GRAM
            if ours[before : before + gram] != theirs[item_before : item_before + gram]:
                continue
            left = 0
            while left < min(before, item_before) and ours[before - left - 1] == theirs[item_before - left - 1]:
                left += 1
            right = gram
            while before + right < len(ours) and item_before + right < len(theirs) and ours[before + right] == theirs[item_before + right]:
                right += 1
            if left + right >= (size or WINDOW):
                kept.append(k)
                start.append(at - left)
                stop.append(at + right)
        part = rows.select(["doc", "item"]).take(pa.array(kept, pa.int64()))
        yield pa.RecordBatch.from_arrays([*part.columns, pa.array(start, pa.int32()), pa.array(stop, pa.int32())], names=["doc", "item", "start", "stop"])


def _covered(spans):
    """Number of words that the sorted spans cover together."""
    begin = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))

    def add(state, span):
        new = F.greatest(F.lit(0), span["stop"] - F.greatest(state["end"], span["start"]))
        return F.struct(F.greatest(state["end"], span["stop"]).alias("end"), (state["total"] + new).alias("total"))

    return F.aggregate(F.array_sort(spans), begin, add, lambda state: state["total"].cast("long"))


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Report how much of each document stands in the benchmark: (doc_id, n_words, n_hit, items).

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.  Words consist of letters,
    digits and characters outside ASCII, without the case of A-Z.  A word is hit if it lies in 10 consecutive words
    that an item has too, or in the whole text of an item of fewer words.  ``items`` holds the ids (as sorted text) of
    the items met.  A null or empty text has no words; an item with a null id hits words but isn't listed.  Repeated
    items count once for each id.  Rows that share a ``doc_id`` each get the hits of all of them.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), "text")
    found = f"n_words long, prints array<struct<{_PRINT.replace(' ', ':').replace(',:', ',')}>>"
    lengths = stored(items.mapInArrow(_find(list(range(1, WINDOW)), None), f"id string, {found}"), "items")
    sizes = sorted(r[0] for r in lengths.where(F.col("n_words").between(1, WINDOW - 1)).select("n_words").distinct().collect())
    prints = lengths.select(F.col("id").alias("item"), F.inline("prints")).drop("at")
    prints = prints.withColumnsRenamed({"before": "item_before", "context": "item_context"}).distinct()

    slot = F.col("print").bitwiseAND(F.lit(FILTER_BITS - 1))
    bits = prints.groupBy(F.shiftright(slot, 6).alias("slot")).agg(F.bit_or(F.expr("shiftleft(1L, cast(print & 63 as int))")).alias("bits"))
    table = np.zeros(FILTER_BITS // 64, dtype=np.uint64)
    for row in bits.collect():  # at most FILTER_BITS / 64 rows
        table[row["slot"]] = np.int64(row["bits"]).view(np.uint64)
    wanted = spark.sparkContext.broadcast(table)

    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    scanned = stored(texts.mapInArrow(_find(sizes, wanted), f"id long, {found}"), "prints")
    ours = scanned.select(F.col("id").alias("doc"), F.inline("prints"))
    hits = ours.join(prints, ["print", "size"]).mapInArrow(_extend, "doc long, item string, start int, stop int")
    spans = hits.groupBy("doc", "start", "stop").agg(F.collect_set("item").alias("items"))
    per_document = spans.groupBy("doc").agg(
        _covered(F.collect_list(F.struct("start", "stop"))).alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")
    )
    return scanned.join(per_document, F.col("id") == F.col("doc"), "left").select(
        F.col("id").alias("doc_id"), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def leaked_benchmark_passages(spark, folder: str) -> DataFrame:
    """For each document its words that also stand in benchmark items, and a digest of those items' ids."""
    read = lambda table: spark.read.parquet(f"{folder}/{table}.parquet")
    met = benchmark_overlap(read("documents"), read("benchmark"))
    return met.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
