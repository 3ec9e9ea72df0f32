"""A smoothed word-pair language model learnt from a corpus and applied to all of it.

The model grows with the corpus, so it's never gathered in one place.  Texts are packed into chunks; each chunk asks
the shards of the model for the words and word pairs it holds.  A shard adds up what all chunks sent from training
texts, builds its part of the trie and answers; then every chunk scores its own texts.
"""

from __future__ import annotations

import tempfile
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edflow.llm.elias_fano import PairTrie
from edflow.llm.frames import parts, stored
from edflow.llm.gram_counts import SLOTS, Commonness, commonness
from edflow.llm.words import LOWER, SPACED, mix, split, text_slices

# Words whose counts one task adds up.
SHARD_WORDS = 2_000_000
HELD_OUT = (7, 2)

_END, _BEGIN = np.uint64(0x5DEECE66D1234567), np.uint64(0x2545F4914F6CDD1D)
_SUCCESSOR = np.uint64((1 << 40) - 1)
# Pair counts are kept in steps of an eighth of an octave; 255 stands for none.
_STEPS, _NONE = 8, 255
_KINDS = 128


def held_out(doc_id: int | None) -> bool:
    """Whether a document is kept from training, by the CRC-32 of its id's digits."""
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % HELD_OUT[0] == HELD_OUT[1]


@dataclass
class Routes:
    """Which shard keeps a word, or a pair: that of its first word, unless that word is so common that its pairs are
    spread over all shards."""

    shards: int
    common: Commonness
    spread_level: int

    def level(self, words: np.ndarray) -> np.ndarray:
        found = self.common.levels.value[(mix(words) & np.uint64(SLOTS - 1)).astype(np.int64)].astype(np.int64)
        return np.where(words == _BEGIN, 63, found)

    def home(self, words: np.ndarray) -> np.ndarray:
        return (mix(words) % np.uint64(self.shards)).astype(np.int64)

    def pair(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        both = (mix(contexts + mix(words)) % np.uint64(self.shards)).astype(np.int64)
        return np.where(self.level(contexts) >= self.spread_level, both, self.home(contexts))

    def kind(self, contexts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Contexts that share one interpolation weight: of like count, or of like level if their pairs are spread."""
        level = self.level(contexts)
        return np.where(level >= self.spread_level, 64 + level, np.log2(np.maximum(counts, 1)).astype(np.int64))


class Chunk:
    """Tokens of a chunk's texts (words, then one end for each text), its distinct words and distinct pairs."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, ids: list[int | None], routes: Routes):
        words = split(data, bounds, SPACED, LOWER)
        ends = np.cumsum(words.per_text)
        tokens = np.insert(words.hash, ends, _END)
        self.text = np.insert(words.text, ends, np.arange(len(ids)))
        first = np.ones(len(tokens), dtype=bool)
        first[1:] = self.text[1:] != self.text[:-1]
        self.words, self.word = np.unique(np.append(tokens, _BEGIN), return_inverse=True)
        begin, self.word = self.word[-1], self.word[:-1]
        self.context = np.where(first, begin, np.roll(self.word, 1))
        codes, self.pair = np.unique(self.context * len(self.words) + self.word, return_inverse=True)
        contexts, successors = np.divmod(codes, len(self.words))
        self.held_out = np.array([held_out(i) for i in ids], dtype=bool)
        train = ~self.held_out[self.text]
        self.word_counts = np.bincount(self.word[train], minlength=len(self.words))
        pair_counts = np.bincount(self.pair[train], minlength=len(codes))

        # Pairs in the order in which they're asked for: by shard, context and successor code.
        shard, code = routes.pair(self.words[contexts], self.words[successors]), mix(self.words[successors]) & _SUCCESSOR
        self.order = np.lexsort((code, contexts, shard))
        self.shard, self.contexts = shard[self.order], contexts[self.order]
        self.codes, self.pair_counts = code[self.order], pair_counts[self.order]
        self.home = routes.home(self.words)

    def requests(self, shards: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, slice]]:
        """For each shard: the words it's asked for, which of them it is home to, their fanout, and the pairs' slice."""
        edges = np.searchsorted(self.shard, np.arange(shards + 1))
        by_home = np.argsort(self.home, kind="stable")
        homes = np.searchsorted(self.home[by_home], np.arange(shards + 1))
        for k in range(shards):
            pairs = slice(int(edges[k]), int(edges[k + 1]))
            own = by_home[homes[k] : homes[k + 1]]
            asked, fanout = np.unique(np.concatenate([self.contexts[pairs], own]), return_counts=True)
            mine = self.home[asked] == k
            if len(asked):
                yield k, asked, mine, fanout - mine, pairs


def _pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        for row, to, data, bounds in text_slices(rows.column("text")):
            texts = zstandard.ZstdCompressor(level=3).compress(data.tobytes())
            yield pa.RecordBatch.from_pydict({
                "chunk": [uuid.uuid4().hex], "ids": pa.array([rows.column("doc_id").slice(row, to - row).to_pylist()], pa.list_(pa.int64())),
                "bounds": pa.array([bounds.tolist()], pa.list_(pa.int64())), "texts": [texts],
            })


def _unpacked(row: dict, routes: Routes) -> Chunk:
    data = np.frombuffer(zstandard.decompress(row["texts"]), dtype=np.uint8)
    return Chunk(data, np.array(row["bounds"]), row["ids"], routes)


def _squeezed(*arrays: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(b"".join(x.tobytes() for x in arrays))


def _ask(routes: Routes):
    """Each chunk's words and pairs with their counts in training texts, packed for each shard."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for row in rows.to_pylist():
                chunk, out = _unpacked(row, routes), []
                for shard, asked, mine, fanout, pairs in chunk.requests(routes.shards):
                    codes = chunk.codes[pairs]
                    packed = _squeezed(
                        chunk.words[asked], (chunk.word_counts[asked] * mine).astype(np.uint32), fanout.astype(np.uint32), chunk.pair_counts[pairs].astype(np.uint32),
                        (codes & np.uint64(0xFFFFFFFF)).astype(np.uint32), (codes >> np.uint64(32)).astype(np.uint8),
                    )
                    out.append((shard, row["chunk"], len(asked), len(codes), packed))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], names=["shard", "chunk", "n_words", "n_pairs", "request"])

    return ask


def _request(n_words: int, n_pairs: int, packed: bytes) -> list[np.ndarray]:
    """Words, their counts, their fanout, pair counts and successor codes of a request."""
    raw, out, at = zstandard.decompress(packed), [], 0
    for n, kind in ((n_words, np.uint64), (n_words, np.uint32), (n_words, np.uint32), (n_pairs, np.uint32), (n_pairs, np.uint32), (n_pairs, np.uint8)):
        out.append(np.frombuffer(raw, dtype=kind, count=n, offset=at))
        at += n * np.dtype(kind).itemsize
    low, high = out.pop(4), out.pop(4)
    return [*out, low.astype(np.uint64) | (high.astype(np.uint64) << np.uint64(32))]


def _answer(routes: Routes):
    """Add up a shard's requests, build its trie, and answer each request with word counts and pair values."""

    def answer(table: pa.Table) -> pa.Table:
        asked = [_request(*x) for x in zip(*(table[c].to_pylist() for c in ("n_words", "n_pairs", "request")), strict=True)]
        words, place = np.unique(np.concatenate([a[0] for a in asked]), return_inverse=True)
        counts = np.bincount(place, weights=np.concatenate([a[1] for a in asked])).astype(np.int64)
        fanout = np.concatenate([a[2] for a in asked])
        pair_counts, codes = (np.concatenate([a[k] for a in asked]) for k in (3, 4))
        contexts = np.repeat(place, fanout)
        seen = pair_counts > 0
        contexts, codes, pair_counts = contexts[seen], codes[seen], pair_counts[seen].astype(np.int64)
        order = np.lexsort((codes, contexts))
        contexts, codes, pair_counts = contexts[order], codes[order], pair_counts[order]
        new = np.ones(len(codes), dtype=bool)
        new[1:] = (contexts[1:] != contexts[:-1]) | (codes[1:] != codes[:-1])
        pair_counts = np.add.reduceat(pair_counts, np.flatnonzero(new)) if len(codes) else pair_counts
        contexts, codes = contexts[new], codes[new]

        # How often a word after such a context had never followed it in any other place.
        total = np.bincount(contexts, weights=pair_counts, minlength=len(words))
        kind = routes.kind(words, total)[contexts]
        tokens = np.bincount(kind, weights=pair_counts, minlength=_KINDS)
        novel = np.bincount(kind[pair_counts == 1], minlength=_KINDS)
        sums = np.concatenate([tokens, novel, [counts.sum(), np.count_nonzero(counts)]]).astype(np.int64)

        nodes, fan = np.unique(contexts, return_counts=True)
        values = np.minimum(np.round(_STEPS * np.log2(np.maximum(pair_counts, 1))), _NONE - 1).astype(np.uint8)
        with tempfile.TemporaryDirectory() as folder:
            trie = PairTrie(Path(folder) / "pairs", words[nodes], fan, codes, values)
            ends = np.cumsum([len(a[0]) for a in asked])
            replies = [_squeezed(counts[place[e - len(a[0]) : e]].astype(np.uint64), trie.find(a[0], a[2], a[4], _NONE)) for a, e in zip(asked, ends, strict=True)]
            del trie
        nothing = pa.array([None] * len(replies) + [sums.tolist()], pa.list_(pa.int64()))
        return pa.table({"chunk": [*table["chunk"].to_pylist(), None], "shard": [*table["shard"].to_pylist(), None], "reply": [*replies, None], "sums": nothing})

    return answer


def _score(routes: Routes, sums: np.ndarray):
    """Score a chunk's texts with the shards' answers."""
    tokens, novel, (n_tokens, n_words) = sums[:_KINDS], sums[_KINDS : 2 * _KINDS], sums[2 * _KINDS :]
    fresh = (novel + 1) / (tokens + 2)

    def score(chunks: pa.Table, answers: pa.Table) -> pa.Table:
        replies = dict(zip(answers["shard"].to_pylist(), answers["reply"].to_pylist(), strict=True))
        out = []
        for row in chunks.to_pylist():
            chunk = _unpacked(row, routes)
            word_counts, values = np.zeros(len(chunk.words)), np.full(len(chunk.codes), _NONE, dtype=np.uint8)
            for shard, asked, mine, _, pairs in chunk.requests(routes.shards):
                reply = zstandard.decompress(replies[shard])
                word_counts[asked[mine]] = np.frombuffer(reply, dtype=np.uint64, count=len(asked))[mine]
                values[pairs] = np.frombuffer(reply, dtype=np.uint8, offset=8 * len(asked))
            # As often as a text begins, one ends.
            word_counts[chunk.words == _BEGIN] = word_counts[chunk.words == _END]
            weight = fresh[routes.kind(chunk.words, word_counts)]
            pair_counts = np.zeros(len(values))
            pair_counts[chunk.order] = np.where(values == _NONE, 0, 2.0 ** (values / _STEPS))
            alone = (word_counts + 1) / (n_tokens + n_words + 1)
            after = np.minimum(1, pair_counts[chunk.pair] / np.maximum(word_counts[chunk.context], 1))
            share = weight[chunk.context]
            chance = (1 - share) * after + share * alone[chunk.word]
            total = lambda x: np.bincount(chunk.text, weights=x, minlength=len(row["ids"]))
            out.append(pa.table({
                "doc_id": pa.array(row["ids"], pa.int64()), "held_out": chunk.held_out, "n_tokens": np.bincount(chunk.text).astype(np.int64),
                "n_known": total(word_counts[chunk.word] > 0).astype(np.int64), "train_tokens": np.full(len(row["ids"]), int(n_tokens)),
                "base_score": total(np.log10(alone[chunk.word])), "score": total(np.log10(chance)),
            }))
        return pa.concat_tables(out)

    return score


def score_documents(documents: DataFrame) -> DataFrame:
    """Log10 probability of every text: (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score).

    Words are separated by ASCII white space and compared without the case of A-Z; an end token closes each text.
    Six sevenths of the documents, chosen by id, train the model.  ``base_score`` comes from word counts alone, each
    raised by one.  ``score`` mixes in how often the word followed the one before it; the mix depends on how often
    contexts of like frequency met new words.  Pair counts are kept in steps of an eighth of an octave.  A null or
    empty text has its end token alone.  Each row is scored, and trains, on its own, repeated rows too.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    chunks = stored(texts.mapInArrow(_pack_chunks, "chunk string, ids array<long>, bounds array<long>, texts binary"), "chunks")
    common = commonness(texts.select("text"), 1, SPACED, LOWER)
    usual = common.n_words / SLOTS
    spread = 1 + int(np.ceil(np.log2(max(1.0, SHARD_WORDS / 20 / (4 + 4 * usual**0.5)))))
    routes = Routes(parts(documents.sparkSession, common.n_words, SHARD_WORDS), common, min(spread, 63))

    asked = chunks.mapInArrow(_ask(routes), "shard long, chunk string, n_words long, n_pairs long, request binary")
    answers = stored(asked.groupBy("shard").applyInArrow(_answer(routes), "chunk string, shard long, reply binary, sums array<long>"), "answers")
    sums = np.zeros(2 * _KINDS + 2)
    for row in answers.where("chunk is null").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("n")).collect():
        sums[row["pos"]] = row["n"]
    replies = answers.where("chunk is not null").select("chunk", "shard", "reply")
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return chunks.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(_score(routes, sums), schema)


def document_likelihoods(spark, folder: str) -> DataFrame:
    """How probable each document's text is under a model of the other documents' words."""
    return score_documents(spark.read.parquet(f"{folder}/documents.parquet"))
