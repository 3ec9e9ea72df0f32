"""Quality and toxicity of documents, learnt from few labels by two classifiers that teach each other."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edflow.llm.words import ALPHANUMERIC, LOWER, mix, split, text_slices

# Rows that the views teach each other on, whatever the size of the corpus; words are then counted in all documents.
LABELLED_ROWS = 6_000
UNLABELLED_ROWS = 6_000
ROUNDS = 3
# A view passes on a label that it gives with at least this probability.
CONFIDENT = 0.97
SLOTS = 1 << 18
# A feature of a single sampled document says nothing; the weights' shrinkage deals with other chance ones.
LEAST_DOCUMENTS = 2
TARGETS = ("quality", "toxic")

_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_ODD = np.isin(np.arange(256), list(b"!#$%&*|<>{}[]=~^_@"))


def _slots(*parts: np.ndarray) -> np.ndarray:
    """Feature numbers of combined values."""
    total = np.zeros(1, dtype=np.uint64)
    for x in parts:
        total = mix(total + np.asarray(x).astype(np.uint64) + np.uint64(1))
    return (total & np.uint64(SLOTS - 1)).astype(np.int64)


def text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct words of each text, and its shares of capitals, odd characters and repeated words in coarse steps."""
    for _, _, data, bounds in text_slices(texts):
        words = split(data, bounds, ALPHANUMERIC, LOWER)
        slots = _slots(words.hash)
        edge = np.concatenate([[0], np.cumsum(words.per_text)])
        upper, odd = (np.diff(np.concatenate([[0], np.cumsum(flag[data])])[bounds]) for flag in (_UPPER, _ODD))
        size = np.maximum(1, np.diff(bounds))
        for k, (a, b) in enumerate(zip(edge[:-1], edge[1:], strict=True)):
            own = np.unique(slots[a:b])
            shares = np.array([upper[k] / size[k], odd[k] / size[k], 1 - len(own) / max(1, b - a)])
            shape = _slots(np.arange(3) + 1000, np.floor(20 * shares))
            yield np.unique(np.concatenate([own, shape]))


def metadata_features(rows: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Language, source, both together, and the length's octave."""
    code = lambda x: hash_text("" if x is None else str(x))
    for lang, source, n_chars in zip(*(rows.column(c).to_pylist() for c in ("lang", "source", "n_chars")), strict=True):
        a, b, c = code(lang), code(source), int(max(0, n_chars or 0)).bit_length()
        yield np.unique(np.concatenate([_slots([1], [a]), _slots([2], [b]), _slots([3], [a], [b]), _slots([4], [c])]))


def hash_text(text: str) -> int:
    raw = np.frombuffer(text.encode(), dtype=np.uint8)
    return int(split(raw, np.array([0, len(raw)]), np.ones(256, dtype=bool), np.arange(256, dtype=np.uint8)).hash.sum(dtype=np.uint64)) >> 1


@dataclass
class Linear:
    """Logistic regression on the presence of features."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(SLOTS))
    offset: float = 0.0

    def margins(self, rows: list[np.ndarray]) -> np.ndarray:
        return np.array([self.weights[x].sum() for x in rows]) + self.offset

    @staticmethod
    def fit(rows: list[np.ndarray], labels: np.ndarray, steps: int = 200, shrink: float = 5e-4) -> Linear:
        """Adaptive gradient steps; ``shrink`` pulls every weight to zero, where words of no account stay."""
        flat, row = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(x) for x in rows])
        common = np.bincount(flat, minlength=SLOTS) >= LEAST_DOCUMENTS
        flat, row = flat[common[flat]], row[common[flat]]
        columns, place = np.unique(flat, return_inverse=True)
        w, offset, past, past_offset = np.zeros(len(columns)), 0.0, np.full(len(columns), 1e-8), 1e-8
        for _ in range(steps):
            margin = np.bincount(row, weights=w[place], minlength=len(rows)) + offset
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) / len(rows)
            slope = np.bincount(place, weights=error[row], minlength=len(columns))
            past += slope**2
            past_offset += error.sum() ** 2
            step = 0.2 / np.sqrt(past)
            w -= step * slope
            w = np.sign(w) * np.maximum(0, np.abs(w) - step * shrink)
            offset -= 0.2 * error.sum() / np.sqrt(past_offset)
        out = Linear(offset=offset)
        out.weights[columns] = w
        return out


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Factors for the views' margins, and an offset, that turn them into a log odds of the label (Newton's method)."""
    x = np.column_stack([margins, np.ones(len(margins))])
    factors = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ factors, -30, 30)))
        slope = x.T @ (p - labels) + 1e-2 * factors
        factors -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(factors)), slope)
    return factors


@dataclass
class TwoViews:
    """A classifier for each view, maybe a second one for the text, and the factors that combine their margins."""

    views: list[Linear]
    factors: np.ndarray

    def probability(self, rows: list[list[np.ndarray]]) -> np.ndarray:
        margins = np.column_stack([v.margins(r) for v, r in zip(self.views, [*rows, rows[0]], strict=False)])
        return 1 / (1 + np.exp(-np.clip(margins @ self.factors[:-1] + self.factors[-1], -30, 30)))


def co_train(labelled: list[list[np.ndarray]], labels: np.ndarray, pool: list[list[np.ndarray]]) -> TwoViews:
    """Fit both views on the labelled rows; over the rounds each takes in the labels the other is sure of.

    Every fourth labelled row is kept from fitting and calibrates the views, alone and together.
    """
    test = np.arange(len(labels)) % 4 == 3
    pick = lambda rows, flags: [rows[k] for k in np.flatnonzero(flags)]
    taught: list[dict[int, float]] = [{}, {}]
    views = [Linear(), Linear()]
    for turn in range(ROUNDS):
        for v in (0, 1):
            own = taught[v]
            views[v] = Linear.fit(pick(labelled[v], ~test) + [pool[v][k] for k in own], np.concatenate([labels[~test], list(own.values())]))
        if turn == ROUNDS - 1 or not pool[0]:
            break
        for v in (0, 1):
            a, b = _calibrate(views[v].margins(pick(labelled[v], test))[:, None], labels[test])
            chance = 1 / (1 + np.exp(-np.clip(a * views[v].margins(pool[v]) + b, -30, 30)))
            for k in np.flatnonzero((chance >= CONFIDENT) | (chance <= 1 - CONFIDENT)):
                taught[1 - v].setdefault(int(k), float(chance[k] > 0.5))
    margins = np.column_stack([views[v].margins(pick(labelled[v], test)) for v in (0, 1)])
    return TwoViews(views, _calibrate(margins, labels[test]))


def with_words(model: TwoViews, words: Linear, held: list[list[np.ndarray]], labels: np.ndarray) -> TwoViews:
    """The model with ``words`` as a further classifier of the text, calibrated anew on rows kept from fitting."""
    views = [*model.views, words]
    margins = np.column_stack([v.margins(r) for v, r in zip(views, [*held, held[0]], strict=True)])
    return TwoViews(views, _calibrate(margins, labels))


def telling_words(without: np.ndarray, having: np.ndarray, n_without: int, n_having: int) -> Linear:
    """Weights of features most of whose documents bear the rarer label, from counts of documents without and with it.

    A weight is the feature's log odds beyond the corpus's, shrunk by what chance gives the luckiest of all features.
    """
    if n_having > n_without:
        return Linear(-telling_words(having, without, n_having, n_without).weights)
    base, total = n_having / max(1, n_having + n_without), having + without
    told = np.flatnonzero((2 * having > total) & (having > base * total))
    if not len(told) or not n_without:
        return Linear()
    a, b = having[told], without[told]
    surprise = 2 * (a * np.log(a / ((a + b) * base)) + b * np.log(np.maximum(b, 1) / ((a + b) * (1 - base))))
    chance = 2 * np.log(max(2, np.count_nonzero(total)))
    odds = np.log((a + base) / (b + 1 - base)) - np.log(base / (1 - base))
    out = Linear()
    out.weights[told] = odds * np.maximum(0, 1 - chance / np.maximum(surprise, 1e-9))
    return out


def count_words(documents: DataFrame, models: dict[str, TwoViews], given: dict[int, dict[str, int]], held: set[int]) -> dict[str, np.ndarray]:
    """In how many documents without and with each label every text feature occurs; the last row counts the documents.

    Labels are those of ``given`` or, for all other documents, the ones that the models are sure of.  Documents of
    ``held`` are left out.  Each task adds up its own documents, so a slot costs one row a task.
    """
    known = documents.sparkSession.sparkContext.broadcast((models, given, held))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models, given, held = known.value
        totals = np.zeros((2 * len(TARGETS), SLOTS + 1), dtype=np.int64)
        for rows in batches:
            for start in range(0, len(rows), 1000):
                part = rows.slice(start, 1000)
                ids = part.column("doc_id").to_pylist()
                views = [list(text_features(part.column("text"))), list(metadata_features(part))]
                free = np.array([x not in held for x in ids])
                for k, target in enumerate(TARGETS):
                    chance = models[target].probability(views)
                    for n in (n for n, x in enumerate(ids) if x in given):
                        chance[n] = given[ids[n]][target]
                    for side, sure in enumerate((chance <= 1 - CONFIDENT, chance >= CONFIDENT)):
                        found = [views[0][n] for n in np.flatnonzero(sure & free)]
                        if found:
                            totals[2 * k + side] += np.bincount(np.concatenate(found), minlength=SLOTS + 1)
                            totals[2 * k + side, SLOTS] += len(found)
        slots = np.flatnonzero(totals.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(slots), *(pa.array(x[slots]) for x in totals)], names=["slot", *names])

    names = [f"{t}_{side}" for t in TARGETS for side in (0, 1)]
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang", "source", "n_chars")
    counts = texts.mapInArrow(count, ", ".join(f"{c} long" for c in ["slot", *names]))
    table = counts.groupBy("slot").agg(*[F.sum(c).alias(c) for c in names]).toArrow()
    out = {t: np.zeros((2, SLOTS + 1), dtype=np.int64) for t in TARGETS}
    for t in TARGETS:
        for side in (0, 1):
            out[t][side, table["slot"].to_numpy()] = table[f"{t}_{side}"].to_numpy()
    return out


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        kind = pa.list_(pa.int64())
        found = [pa.array([x.tolist() for x in view], kind) for view in (text_features(rows.column("text")), metadata_features(rows))]
        yield pa.RecordBatch.from_arrays([*rows.select(["doc_id", *TARGETS]).columns, *found], names=["doc_id", *TARGETS, "text_view", "metadata_view"])


def fit_labels(documents: DataFrame, labels: DataFrame) -> dict[str, TwoViews]:
    """Co-train a classifier for quality and one for toxicity, and let them learn more words from all documents.

    The views teach each other on samples of fixed size, drawn by a hash of the id.  What they are then sure of in the
    whole corpus gives a third set of weights, for words too rare to be learnt from a sample.
    """
    spread = F.xxhash64(F.lit(5), "doc_id")
    first = labels.groupBy("doc_id").agg(*[F.max(t).alias(t) for t in TARGETS])
    known = first.dropna().orderBy(spread).limit(LABELLED_ROWS)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang", "source", "n_chars")
    others = texts.select("doc_id").join(first, "doc_id", "left_anti").orderBy(spread).limit(UNLABELLED_ROWS)
    sample = known.unionByName(others, allowMissingColumns=True)
    rows = texts.join(F.broadcast(sample), "doc_id").mapInArrow(_features, "doc_id long, quality int, toxic int, text_view array<long>, metadata_view array<long>").toArrow().to_pylist()
    views = lambda kept: [[np.array(r[v], dtype=np.int64) for r in kept] for v in ("text_view", "metadata_view")]
    told, pool = sorted((r for r in rows if r["quality"] is not None), key=lambda r: r["doc_id"]), [r for r in rows if r["quality"] is None]
    if not told:
        none = TwoViews([Linear(), Linear()], np.zeros(3))
        return dict.fromkeys(TARGETS, none)
    models = {t: co_train(views(told), np.array([float(r[t]) for r in told]), views(pool)) for t in TARGETS}
    held = told[3::4]
    counts = count_words(documents, models, {r["doc_id"]: {t: r[t] for t in TARGETS} for r in told}, {r["doc_id"] for r in held})
    return {t: with_words(models[t], telling_words(*counts[t][:, :SLOTS], *counts[t][:, SLOTS].tolist()), views(held), np.array([float(r[t]) for r in held])) for t in TARGETS}


def rate_documents(documents: DataFrame, models: dict[str, TwoViews]) -> DataFrame:
    """Score every document: (doc_id, quality, toxicity, kept), both scores being probabilities.

    ``kept`` says that a text is rather good than bad and rather clean than toxic.  Null texts and metadata count as
    empty.  A repeated row is scored again.
    """
    held = documents.sparkSession.sparkContext.broadcast(models)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for start in range(0, len(rows), 1000):
                part = rows.slice(start, 1000)
                views = [list(text_features(part.column("text"))), list(metadata_features(part))]
                quality, toxic = (held.value[t].probability(views) for t in TARGETS)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(quality), pa.array(toxic), pa.array((quality >= 0.5) & (toxic < 0.5))], names=["doc_id", "quality", "toxicity", "kept"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang", "source", "n_chars")
    return texts.mapInArrow(rate, "doc_id long, quality double, toxicity double, kept boolean")


def rated_documents(spark, folder: str) -> DataFrame:
    """Quality and toxicity of every document, learnt from the labelled ones."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return rate_documents(documents, fit_labels(documents, spark.read.parquet(f"{folder}/labels.parquet")))
