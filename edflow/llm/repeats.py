"""Removal of passages that an earlier document already has.

Windows of consecutive words are compared exactly across the whole corpus.  Consecutive windows that share their rarest
short gram (the minimiser) travel as one packed string to that gram's bucket, where sorting brings equal windows
together.  Equal windows have equal minimisers, so they always meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from edflow.llm.frames import packed, parts, unpacked
from edflow.llm.gram_counts import Commonness, commonness
from edflow.llm.words import KEEP, SPACED, Words, covered, equal_groups, joined, split, text_slices

WINDOW = 13
MINIMISER_WORDS = 3
# Words of the corpus for each bucket; a bucket's packed strings hold about three times as many.
BUCKET_WORDS = 400_000

_SENT = "bucket int, docs binary, starts binary, sizes binary, known boolean, words binary"
_SPANS = "doc_id long, start int, stop int"


def _runs(doc: np.ndarray, at: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge windows that start at ``at`` and touch into spans of words: (doc, start, stop)."""
    order = np.lexsort((at, doc))
    doc, at = doc[order], at[order]
    first = np.ones(len(doc), dtype=bool)
    first[1:] = (doc[1:] != doc[:-1]) | (at[1:] > at[:-1] + window)
    last = np.roll(first, -1)
    return doc[first], at[first], at[last] + window


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of each run of ``width``, in a number of steps that grows with the logarithm of the width."""
    least, have = values, 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    return least


def _repeated(words: Words, grams: np.ndarray, whole: np.ndarray, doc: np.ndarray, window: int) -> np.ndarray:
    """Windows (positions of their first word) that also start in a text with a smaller id; compared byte by byte."""
    at = np.flatnonzero(whole)
    inside, group = equal_groups(grams[at])
    at = at[inside]
    if not len(at):
        return at
    text, starts = joined(words)
    text = text.tobytes()
    ids = doc[words.text[at]]
    order = np.lexsort((ids, group))
    at, ids, group = at[order], ids[order], group[order]
    hit = np.zeros(len(at), dtype=bool)
    least: dict[bytes, int] = {}
    before = -1
    for k, (g, i, a, b) in enumerate(zip(group.tolist(), ids.tolist(), starts[at].tolist(), starts[at + window].tolist(), strict=True)):
        if g != before:
            least, before = {}, g
        hit[k] = least.setdefault(text[a:b], i) < i
    return at[hit]


def _send(common: Commonness, buckets: int, window: int):
    """For each slice of documents: its packed strings by bucket, and the repeats found within the slice."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3)
        for rows in batches:
            ids = rows.column("doc_id").to_numpy(zero_copy_only=False)
            for row, to, data, bounds in text_slices(rows.column("text")):
                doc, words = ids[row:to], split(data, bounds, SPACED, KEEP)
                grams, whole = words.grams(window)
                if not whole.any():
                    continue
                origin = np.concatenate([[0], np.cumsum(words.per_text)])[:-1]
                # A window that a smaller id of this slice has is settled here: only that id's copy needs to travel.
                hit = _repeated(words, grams, whole, doc, window)
                whole[hit] = False
                of, start, stop = _runs(doc[words.text[hit]], hit - origin[words.text[hit]], window)
                out = [(int(b), of[m], start[m], (stop - start)[m], True, b"") for b in np.unique(of % buckets) for m in [of % buckets == b]]

                short, _ = words.grams(MINIMISER_WORDS)
                least = _sliding_least(common.ranked(short), window - MINIMISER_WORDS + 1)
                at = np.flatnonzero(whole)
                first = np.ones(len(at), dtype=bool)
                first[1:] = (least[at[1:]] != least[at[:-1]]) | (at[1:] != at[:-1] + 1)
                start, stop = at[first], at[np.roll(first, -1)] + window
                bucket = (least[start] % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                start, stop, bucket = start[order], stop[order], bucket[order]
                text, place = joined(words)
                text = text.tobytes()
                edges = np.concatenate([[0], np.flatnonzero(np.diff(bucket)) + 1, [len(bucket)]]) if len(bucket) else [0]
                for a, b in zip(edges[:-1], edges[1:], strict=True):
                    strings = b"".join(text[x:y] for x, y in zip(place[start[a:b]].tolist(), place[stop[a:b]].tolist(), strict=True))
                    t = words.text[start[a:b]]
                    out.append((int(bucket[a]), doc[t], start[a:b] - origin[t], stop[a:b] - start[a:b], False, pack.compress(strings)))
                if out:
                    yield pa.RecordBatch.from_pydict({
                        "bucket": pa.array([x[0] for x in out], pa.int32()),
                        "docs": [x[1].astype(np.int64).tobytes() for x in out],
                        "starts": [x[2].astype(np.int32).tobytes() for x in out],
                        "sizes": [x[3].astype(np.int32).tobytes() for x in out],
                        "known": [x[4] for x in out],
                        "words": [x[5] for x in out],
                    })

    return send


def _meet(window: int):
    """Within a bucket: spans of words covered by windows that a smaller id has too."""

    def meet(table: pa.Table) -> pa.Table:
        def numbers(name: str, kind: type, known: bool) -> np.ndarray:
            return np.frombuffer(b"".join(x for x, k in zip(table[name].to_pylist(), told, strict=True) if k == known), dtype=kind)

        told = table["known"].to_pylist()
        docs, starts, sizes = (numbers(n, k, False) for n, k in (("docs", np.int64), ("starts", np.int32), ("sizes", np.int32)))
        data = np.frombuffer(b"".join(zstandard.decompress(x) for x in table["words"].to_pylist() if x), dtype=np.uint8)
        # Words end with one space each, so the packed strings' bounds follow from their numbers of words.
        ends = np.concatenate([[0], np.flatnonzero(data == 32) + 1])
        origin = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        words = split(data, ends[origin], SPACED, KEEP)
        grams, whole = words.grams(window)
        hit = _repeated(words, grams, whole, docs, window)
        string = words.text[hit]
        doc, start, stop = _runs(docs[string], starts[string] + hit - origin[string], window)
        of, at, size = (numbers(n, k, True) for n, k in (("docs", np.int64), ("starts", np.int32), ("sizes", np.int32)))
        return pa.table({
            "doc_id": np.concatenate([doc, of]),
            "start": np.concatenate([start, at]).astype(np.int32),
            "stop": np.concatenate([stop, at + size]).astype(np.int32),
        })

    return meet


def repeated_spans(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Spans of words that an earlier document has: one row (doc_id, start, stop) for each, ``stop`` excluded.

    ``documents`` has ``doc_id`` (long) and ``text``.  A span consists of windows of ``window`` words each of which
    also starts in a document with a smaller id.  Spans of one document may overlap.

    A passage that many documents share doesn't fill one bucket: each slice of documents sends a window once, for its
    smallest id, and windows that also hold words from around the passage go to the bucket of a rarer gram.
    """
    texts = documents.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    common = commonness(texts.select("text"), MINIMISER_WORDS, SPACED, KEEP)
    buckets = parts(documents.sparkSession, common.n_words, BUCKET_WORDS)
    return texts.mapInArrow(_send(common, buckets, window), _SENT).groupBy("bucket").applyInArrow(_meet(window), _SPANS)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the spans' words out of each text."""
    for rows in batches:
        for row, to, data, bounds in text_slices(rows.column("text")):
            words = split(data, bounds, SPACED, KEEP)
            count = words.per_text
            origin = np.concatenate([[0], np.cumsum(count)])
            spans = rows.column("spans").slice(row, to - row)
            of = np.repeat(np.arange(to - row), spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
            flat = spans.flatten()
            gone = covered(origin[of] + flat.field("start").to_numpy(), origin[of] + flat.field("stop").to_numpy(), len(words.hash))
            kept = Words(data, bounds, words.hash[~gone], words.start[~gone], words.end[~gone], words.text[~gone])
            text, at = joined(kept)
            text, edge = text.tobytes(), at[np.concatenate([[0], np.cumsum(kept.per_text)])].tolist()
            part = rows.slice(row, to - row)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"), part.column("text"), part.column("others"), pa.array(count),
                    pa.array(np.bincount(words.text[gone], minlength=to - row)),
                    pa.array([text[a : max(a, b - 1)].decode() for a, b in zip(edge[:-1], edge[1:], strict=True)]),
                ],
                names=["doc_id", "text", "others", "n_words", "n_removed", "kept_text"],
            )


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text`` (kept words joined by one space) to each document.

    Words are separated by ASCII white space.  Every word goes that lies in a window of ``window`` words which also
    starts in a document with a smaller ``doc_id``; windows are judged on the texts as they came.  Null and empty
    texts have no words and an empty ``kept_text``.  A document with a null id is neither cut nor counted as an
    earlier one.  Repeated rows of one id don't cut each other; an id must not stand for two different texts.  Other
    columns pass through; those named like an added column are replaced.
    """
    names = {"doc_id": "doc_id", "text": "text"}
    spans = repeated_spans(documents, window).groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    whole = packed(documents, names)
    joint = whole.join(spans.withColumnRenamed("doc_id", "of"), F.col("doc_id") == F.col("of"), "left").drop("of")
    schema = whole.schema.add("n_words", "long").add("n_removed", "long").add("kept_text", "string")
    fields = {f.name: f for f in schema}
    order = ["doc_id", "text", "others", "n_words", "n_removed", "kept_text"]
    return unpacked(joint.mapInArrow(_cut, StructType([fields[n] for n in order])), documents, names)


def earlier_passages_removed(spark, folder: str) -> DataFrame:
    """Cut from every document the passages of 13 words or more that an earlier one has: sizes and digest of the rest."""
    cut = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text"), 256).alias("kept_sha256"))
