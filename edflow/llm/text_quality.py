"""Rules that tell prose from repetitive, padded or incompressible text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructType

from edflow.llm.frames import packed, unpacked
from edflow.llm.words import KEEP, SPACED, covered, equal_groups, mix, split, text_slices

CHUNK_BYTES = 2048
# Least and largest ratio of text size to zstandard size that prose shows, at sizes of 2 ** n bytes; between these the
# limits run straight in n.  Longer texts give the compressor more to refer back to.
WHOLE_LIMITS = np.array([
    (8, 0.9, 1.93), (9, 1.2, 1.93), (10, 1.4, 2.07), (11, 1.6, 2.19), (12, 1.7, 2.29),
    (13, 1.8, 2.39), (14, 1.8, 2.46), (15, 1.8, 2.54), (16, 1.8, 2.62), (20, 1.8, 3.0),
])
CHUNK_LIMITS = (1.5, 2.2)
# A text goes when more than this share of its chunks break the chunks' limits.
CHUNK_SHARE = 0.5

MIN_WORDS = 20
REPEAT_WINDOW = 8
REPEAT_PERCENT = 30

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compression_verdict(text: bytes, compress) -> tuple[float, float, bool]:
    """Ratio of the whole text, share of odd chunks, and whether both are within the limits for the text's length."""
    whole = len(text) / len(compress(text))
    low, high = (np.interp(np.log2(len(text) or 1), WHOLE_LIMITS[:, 0], x) for x in WHOLE_LIMITS.T[1:])
    chunks = [text[a : a + CHUNK_BYTES] for a in range(0, len(text) - CHUNK_BYTES + 1, CHUNK_BYTES)]
    odd = sum(not CHUNK_LIMITS[0] <= len(c) / len(compress(c)) <= CHUNK_LIMITS[1] for c in chunks) / max(1, len(chunks))
    return whole, odd, bool(low <= whole <= high) and odd <= CHUNK_SHARE


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set in each text."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compress = zstandard.ZstdCompressor(level=3).compress
    for rows in batches:
        for row, to, data, bounds in text_slices(rows.column("text")):
            words = split(data, bounds, SPACED, KEEP)
            n_words = words.per_text
            grams, whole = words.grams(REPEAT_WINDOW)
            at = np.flatnonzero(whole)
            at = at[equal_groups(mix(grams[at] + mix(words.text[at].astype(np.uint64))))[0]]
            repeated = covered(at, at + REPEAT_WINDOW, len(words.hash))
            n_repeat = np.bincount(words.text[repeated], minlength=to - row)
            failed = (n_words < MIN_WORDS) | (100 * n_repeat > REPEAT_PERCENT * n_words)
            ratio, odd, kept, dup_lines = [], [], [], []
            text = data.tobytes()
            for a, b, bad in zip(bounds[:-1].tolist(), bounds[1:].tolist(), failed.tolist(), strict=True):
                lines = [x for x in text[a:b].split(b"\n") if x.strip(b" \t\v\f\r")]
                dup_lines.append(len(lines) - len(set(lines)))
                whole_ratio, odd_share, good = compression_verdict(text[a:b], compress)
                ratio.append(whole_ratio)
                odd.append(odd_share)
                kept.append(good and not bad)
            part = rows.slice(row, to - row)
            characters = SPACED[data] & (data & 0xC0 != 0x80)
            counts = (n_words, _per_text(characters, bounds), _per_text(_SYMBOLS[data], bounds), np.array(dup_lines), n_repeat)
            yield pa.RecordBatch.from_arrays(
                [*part.columns, *(pa.array(c.astype(np.int64)) for c in counts), pa.array(ratio), pa.array(odd), pa.array(failed), pa.array(kept)],
                names=[*part.schema.names, *_COUNTS, "compression", "odd_chunks", "base_failed", "kept"],
            )


def rate_quality(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add counts, compression ratios and a verdict, ``kept``, to each document.

    Words are separated by ASCII white space.  ``n_repeat_words`` counts words in runs of 8 that the text has twice or
    more; ``n_dup_lines`` counts lines equal to an earlier one.  ``base_failed``: under 20 words, or over 30 % of them
    repeated.  The other texts are judged by how well they compress: the whole text against limits for its length, and
    each full chunk of 2 KB against fixed limits.  Null and empty texts have no words and fail.  Each row is judged
    alone, from its whole text; other columns pass through, those named like an added column are replaced.
    """
    names = {"text": text}
    frame = packed(documents, names)
    schema = StructType(list(frame.schema))
    for name in _COUNTS:
        schema = schema.add(name, LongType())
    schema = schema.add("compression", DoubleType()).add("odd_chunks", DoubleType()).add("base_failed", BooleanType()).add("kept", BooleanType())
    return unpacked(frame.mapInArrow(_measure, schema), documents, names)


def document_quality(spark, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    rated = rate_quality(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return rated.select("doc_id", *_COUNTS, "base_failed", "kept", "compression", "odd_chunks")
