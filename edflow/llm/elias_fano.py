"""A two-level word trie in Elias-Fano form, in one memory-mapped file."""

from __future__ import annotations

from functools import cached_property
from pathlib import Path

import numpy as np


class Monotone:
    """A non-decreasing sequence of integers: low bytes as they are, the rest as gaps in unary in a bit vector."""

    def __init__(self, low: np.ndarray, high: np.ndarray):
        self.low, self.high = low, high

    @staticmethod
    def pack(values: np.ndarray) -> list[np.ndarray]:
        """Arrays that hold ``values``: low bytes and bit vector."""
        n, top = len(values), int(values[-1]) if len(values) else 0
        low_bytes = max(0, (top // max(1, n)).bit_length() // 8)
        low = values.astype("<u8").view(np.uint8).reshape(n, 8)[:, :low_bytes]
        ones = (values.astype(np.uint64) >> np.uint64(8 * low_bytes)).astype(np.int64) + np.arange(n)
        bits = np.zeros((int(ones[-1]) if n else 0) + 1, dtype=np.uint8)
        bits[ones] = 1
        return [np.ascontiguousarray(low), np.packbits(bits, bitorder="little")]

    @cached_property
    def values(self) -> np.ndarray:
        """The whole sequence, decoded in one pass over the bit vector when first asked for."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        out = (ones - np.arange(len(ones))).astype(np.uint64)
        for k in range(self.low.shape[1] - 1, -1, -1):
            out = (out << np.uint64(8)) | self.low[:, k].astype(np.uint64)
        return out


class PairTrie:
    """Successors of each context word with a one-byte value.

    Three monotone sequences: the contexts, pointers to each context's first successor, and the successors, to which
    the last value of the context before is added so that they never fall.  ``contexts`` are distinct and rising,
    ``successors`` rise within a context.
    """

    def __init__(self, file: Path, contexts: np.ndarray, fanout: np.ndarray, successors: np.ndarray, values: np.ndarray):
        pointers = np.concatenate([[0], np.cumsum(fanout)]).astype(np.uint64)
        last = successors[pointers[1:].astype(np.int64) - 1] if len(contexts) else successors[:0]
        added = np.concatenate([[0], np.cumsum(last)])[:-1].astype(np.uint64) if len(contexts) else last
        arrays = [x for part in (contexts, pointers, successors + np.repeat(added, fanout), added) for x in Monotone.pack(part)] + [values]
        shapes, at = [], 0
        with file.open("wb") as out:
            for x in arrays:
                out.write(x.tobytes() + b"\0" * (-x.nbytes % 8))
                shapes.append((at, x.dtype, x.shape))
                at += x.nbytes + (-x.nbytes % 8)
        held = np.memmap(file, dtype=np.uint8, mode="r") if at else np.zeros(0, np.uint8)
        read = [np.asarray(held[a : a + int(np.prod(shape)) * kind.itemsize]).view(kind).reshape(shape) for a, kind, shape in shapes]
        self.contexts, self.pointers, self.successors, self.added = (Monotone(*read[k : k + 2]) for k in range(0, 8, 2))
        self.values = read[8]

    def find(self, contexts: np.ndarray, fanout: np.ndarray, successors: np.ndarray, missing: int) -> np.ndarray:
        """Values of pairs given as contexts with ``fanout`` successors each; ``missing`` for pairs the trie lacks."""
        if not len(self.values):
            return np.full(len(successors), missing, dtype=np.uint8)
        nodes, pointers, added = self.contexts.values, self.pointers.values.view(np.int64), self.added.values
        node = np.minimum(np.searchsorted(nodes, contexts), len(nodes) - 1)
        pair = np.repeat(nodes[node] == contexts, fanout)
        node = np.repeat(node, fanout)[pair]
        wanted = successors[pair] + added[node]
        level = self.successors.values
        # The last successor of the context before may equal the value looked for: the search starts at the pointer.
        place = np.maximum(np.searchsorted(level, wanted), pointers[node])
        found = place < pointers[node + 1]
        found[found] = level[place[found]] == wanted[found]
        out = np.full(len(successors), missing, dtype=np.uint8)
        out[np.flatnonzero(pair)[found]] = self.values[place[found]]
        return out
