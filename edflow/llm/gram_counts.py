"""How common each word n-gram is in a corpus, as a table of fixed size."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame

from edflow.llm.words import split, text_slices

SLOTS = 1 << 20
PART = 1 << 16


@dataclass
class Commonness:
    """A level for each of the hashed slots: 0 for rare n-grams, higher for common ones; and the number of words."""

    levels: Broadcast
    n_words: int

    def ranked(self, grams: np.ndarray) -> np.ndarray:
        """The n-grams' hashes with their level in the top bits, so that rare ones sort first."""
        level = self.levels.value[(grams & np.uint64(SLOTS - 1)).astype(np.int64)].astype(np.uint64)
        return (level << np.uint64(58)) | (grams >> np.uint64(6))


def commonness(texts: DataFrame, size: int, letters: np.ndarray, fold: np.ndarray) -> Commonness:
    """Count the ``size``-word grams of every text (the single column of ``texts``) in hashed slots.

    The table has 2**20 slots whatever the size of the corpus, so tasks send and the driver holds a few megabytes.
    N-grams that share a slot share a level: a rare one may pass for common, never differently in two texts.
    Operators use levels only to choose an order, so their results don't depend on them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, n_words = np.zeros(SLOTS, dtype=np.int64), 0
        for rows in batches:
            for _, _, data, bounds in text_slices(rows.column(0)):
                words = split(data, bounds, letters, fold)
                grams, whole = words.grams(size)
                n_words += len(words.hash)
                slots += np.bincount((grams[whole] & np.uint64(SLOTS - 1)).astype(np.int64), minlength=SLOTS)
        pack = zstandard.ZstdCompressor(level=1).compress
        pieces = [pack(slots[at : at + PART].tobytes()) for at in range(0, SLOTS, PART)]
        yield pa.RecordBatch.from_pydict({"part": list(range(len(pieces))), "counts": pieces, "n_words": [n_words] + [0] * (len(pieces) - 1)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n_words, part = np.zeros(PART, dtype=np.int64), 0, 0
        for rows in batches:
            for part, piece, n in zip(*(rows.column(k).to_pylist() for k in range(3)), strict=True):
                total += np.frombuffer(zstandard.decompress(piece), dtype=np.int64)
                n_words += n
        yield pa.RecordBatch.from_pydict({"part": [part], "counts": [total.tobytes()], "n_words": [n_words]})

    schema = "part long, counts binary, n_words long"
    found = texts.mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect()
    slots = np.zeros(SLOTS, dtype=np.int64)
    for row in found:
        slots[row["part"] * PART : (row["part"] + 1) * PART] = np.frombuffer(row["counts"], dtype=np.int64)
    # What unrelated rare n-grams add up to in one slot counts as rare.
    usual = float(np.median(slots))
    excess = (slots - usual) / (4 + 4 * usual**0.5)
    levels = np.clip(np.floor(np.log2(np.maximum(excess, 0.5))) + 1, 0, 63).astype(np.uint8)
    return Commonness(texts.sparkSession.sparkContext.broadcast(levels), sum(row["n_words"] for row in found))
