"""Operators on whole texts against brute force over small, partly odd rows made up for the tests."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from edflow.llm import similar_sets
from edflow.llm.benchmark_overlap import benchmark_overlap
from edflow.llm.frames import sifted, slice_names
from edflow.llm.repeats import remove_repeats
from edflow.llm.similar_sets import similar_documents
from edflow.llm.text_quality import compression_verdict, rate_quality

PASSAGE = " ".join(f"p{k}" for k in range(40))
TEXTS = [
    (1, f"Intro one. {PASSAGE} tail one"),
    (2, f"other words {PASSAGE}\n\nand more"),
    (3, PASSAGE.upper()),
    (4, PASSAGE.replace("p20 ", "changed ")),
    (5, None),
    (6, ""),
    (7, " \n\t "),
    (8, "same few words"),
    (9, "Same  few\nwords"),
    (10, "la " * 300),
    (11, "é" * 70_000 + " ü " + PASSAGE),
    (12, PASSAGE),
    (13, PASSAGE),
]


def spaced(text, lower=False):
    text = text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text) if lower else text)


@pytest.fixture(scope="module")
def documents(spark):
    # Columns named like the operators' own must not disturb them.
    return spark.createDataFrame([(i, t, "x", 1) for i, t in TEXTS], "doc_id long, text string, n_words string, bucket int")


def test_repeated_passages_are_cut_from_later_documents(documents):
    first = {}
    for i, t in TEXTS:
        w = spaced(t)
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    got = {r["doc_id"]: r for r in remove_repeats(documents).collect()}
    assert len(got) == len(TEXTS)
    for i, t in TEXTS:
        w = spaced(t)
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(k, k + 13)}
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(w), len(gone))
        assert got[i]["kept_text"] == " ".join(x for k, x in enumerate(w) if k not in gone)
        assert got[i]["text"] == t and got[i]["bucket"] == 1


def shingles(text):
    w = spaced(text, lower=True)
    return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def linked_rows(rows):
    """(doc_id, n_shingles, component_id, n_links) of each row, by comparing all pairs."""
    sets = [shingles(t) for _, t in rows]
    near = [[a != b and 4 * len(x & y) >= 3 * len(x | y) > 0 for b, y in enumerate(sets)] for a, x in enumerate(sets)]
    group = [i for i, _ in rows]
    for _ in rows:
        group = [min([group[a], *[group[b] for b in range(len(rows)) if near[a][b]]]) for a in range(len(rows))]
    return Counter((i, len(x), g, sum(n)) for (i, _), x, g, n in zip(rows, sets, group, near, strict=True))


def test_similar_documents_form_groups(documents):
    got = Counter(tuple(r) for r in similar_documents(documents).collect())
    assert got == linked_rows(TEXTS)
    group = {i: (g, n) for i, _, g, n in got}
    assert group[9] == (8, 1) and group[13] == (1, 6) and group[6] == (6, 0)


@pytest.mark.parametrize("tile", [2_000_000, 3_000])
def test_every_link_is_counted_whatever_the_tiles_hold(spark, monkeypatch, tile):
    # Made-up texts: families whose members differ in a few words and in length, exact copies, and a repeated row.
    monkeypatch.setattr(similar_sets, "TILE_SHINGLES", tile)
    random = np.random.default_rng(5)
    rows = []
    for family in range(4):
        base = [f"f{family}w{k}" for k in range(60)]
        for _ in range(25):
            words = list(base[: random.integers(35, 61)])
            for k in random.integers(0, len(words), random.integers(0, 3)):
                words[k] = f"x{random.integers(0, 4)}"
            rows.append((len(rows) * 3 + 1, " ".join(words)))
    rows.append(rows[7])
    got = Counter(tuple(r) for r in similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == linked_rows(rows)


def test_benchmark_passages_are_found_whole(documents, spark):
    items = [(1, "p5 p6 P7 p8 p9, p10 p11 p12 p13 p14 else"), (2, "few words"), (3, None), (4, "p1 p2 p3 p4 other p6 p7 p8 p9 p10"), (5, "few words"), (6, "")]
    got = {r["doc_id"]: r for r in benchmark_overlap(documents, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert len(got) == len(TEXTS)
    for i in (1, 2, 3, 4, 11, 12, 13):
        assert (got[i]["n_hit"], got[i]["items"]) == (10, ["1"])
    assert (got[8]["n_hit"], got[8]["items"], got[8]["n_words"]) == (2, ["2", "5"], 3)
    assert [got[i]["n_hit"] for i in (5, 6, 7, 10)] == [0, 0, 0, 0]


def test_quality_counts_and_verdicts(spark):
    prose = " ".join(f"{a}{b}{c}" for a in ("thr", "m", "qu") for b in ("ie", "o", "a") for c in ("nt", "st", "ld", "rk", "ng"))
    texts = [(1, prose), (2, "spam and eggs for you " * 30), (3, None), (4, "a\na\n\nb"), (5, "#x & <y>")]
    got = {r["doc_id"]: r for r in rate_quality(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert [got[i]["kept"] for i in range(1, 6)] == [True, False, False, False, False]
    assert got[2]["n_repeat_words"] == 150 and got[4]["n_dup_lines"] == 1 and got[5]["n_symbols"] == 4 and got[5]["word_chars"] == 6


def test_padded_prose_compresses_too_well_for_its_length():
    # Made-up words; the padded text has a run of symbols after each of them.
    random = np.random.default_rng(2)
    words = ["".join(random.choice(list("etaoinshrdlu"), random.integers(2, 9))) for _ in range(260)]
    padded = " ".join(w + str(random.choice(["###", "$$$", "%%%", "&&&"])) for w in words[:150])
    compress = zstandard.ZstdCompressor(level=3).compress
    assert compression_verdict(" ".join(words).encode(), compress)[2]
    assert not compression_verdict(padded.encode(), compress)[2]


@pytest.mark.parametrize(("size", "ratio", "kept"), [(1100, 2.0, True), (1100, 2.2, False), (2000, 2.15, True), (2000, 2.25, False), (60_000, 2.55, True), (60_000, 2.68, False)])
def test_the_compression_limit_rises_with_the_length(size, ratio, kept):
    # A stand-in compressor that gives whole texts the ratio, and chunks one that passes.
    compress = lambda text: b"x" * round(len(text) / (ratio if len(text) == size else 2.0))
    assert compression_verdict(b"a" * size, compress)[2] == kept


def test_empty_tables_give_empty_results(documents, spark):
    none = documents.where("false")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (remove_repeats(none), similar_documents(none), benchmark_overlap(none, items), rate_quality(none)):
        assert Counter(result.collect()) == Counter()


def test_a_repeated_task_names_its_slices_as_before(spark):
    def names(batches):
        for rows, name in zip(batches, slice_names(), strict=False):
            yield pa.RecordBatch.from_pydict({"name": [name], "rows": [rows.num_rows]})

    tasks = spark.range(40, numPartitions=4).mapInArrow(names, "name string, rows long")
    first, second = (sorted(r["name"] for r in tasks.collect()) for _ in range(2))
    assert first == second and len(set(first)) == 4


def test_a_sieve_keeps_all_wanted_rows_and_few_others(spark):
    rows, wanted = spark.range(-5000, 5000), spark.range(-5000, 5000, 50)
    kept = [r["id"] for r in sifted(rows, wanted.union(wanted), "id", 200).collect()]
    assert set(range(-5000, 5000, 50)) <= set(kept)
    assert len(kept) == len(set(kept)) < 1500
