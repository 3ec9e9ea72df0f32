"""Spelling variants against brute force over made-up words."""

import random
from collections import Counter

import pytest

from edflow.llm import spelling
from edflow.llm.spelling import letter_runs, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(occurrences):
    n = {w: c for w, c in Counter(occurrences).items() if w is not None and len(w) >= 7 and c >= 2}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best is not None and n[best] >= 10 * n[w] else None
    out = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (n[w], len(near[w]), form[w], n.get(form[w]), root)
    return out


def result(spark, occurrences):
    table = spark.createDataFrame([(w, "x", 1) for w in occurrences], "word string, n string, level int")
    columns = ("n", "n_near", "form", "form_n", "root")
    return {r["word"]: tuple(r[c] for c in columns) for r in spelling_variants(table).collect()}


@pytest.mark.parametrize("trie_length", [48, 9])
def test_variants_match_brute_force(spark, monkeypatch, trie_length):
    # A short trie sends most words the way of very long ones.
    monkeypatch.setattr(spelling, "TRIE_LENGTH", trie_length)
    pick = random.Random(4)
    words = ["".join(pick.choice("abé") for _ in range(pick.randint(6, 12))) for _ in range(500)]
    rows = [w for w in words for _ in range(pick.choice([1, 2, 2, 3, 30, 400]))]
    # Runs of one letter, where the place of an edit is ambiguous, and a chain of forms.
    rows += ["a" * k for k in range(6, 14) for _ in range(2)] + ["chaines"] * 2 + ["chainess"] * 25 + ["chainessy"] * 300 + [None] * 3
    want = expected(rows)
    assert result(spark, rows) == want
    assert want["chaines"][4] == "chainessy"


def test_very_long_words_have_neighbours(spark):
    long = "é" * 70_000
    got = result(spark, [long] * 2 + [long + "x"] * 20 + [long[:-1]] * 2)
    assert {len(w): v[1] for w, v in got.items()} == {70_000: 2, 70_001: 1, 69_999: 1}
    assert got[long][2] == long + "x" and got[long[:-1]][2] is None


def test_runs_of_letters(spark):
    texts = spark.createDataFrame([(1, "Ab-cÀ d1E\nß×"), (2, None), (3, "")], "doc_id long, text string")
    assert sorted(r["word"] for r in letter_runs(texts).collect()) == ["ab", "cÀ", "d", "e", "ß×"]


def test_no_words_give_no_rows(spark):
    assert result(spark, []) == {} == result(spark, ["short", "onlyonce"])
