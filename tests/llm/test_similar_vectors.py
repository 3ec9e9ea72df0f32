"""Near-duplicate vectors against brute force, over vectors made up for the tests."""

import math
from collections import defaultdict

import numpy as np
import pytest

from edflow.llm import similar_vectors
from edflow.llm.similar_vectors import caps, near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, h1 string, component_id int"


def expected(rows):
    """n_links and component of each row by comparing all pairs."""
    def unit(v):
        bad = not v or any(x is None or not math.isfinite(x) for x in v) or not any(v)
        return None if bad else np.array(v) / np.linalg.norm(v)

    units = {i: unit(v) for i, v, _ in rows}
    label = {i: k for i, _, k in rows}
    near = defaultdict(set)
    for a in units:
        for b in units:
            if a != b and label[a] is not None and label[a] == label[b] and units[a] is not None and units[b] is not None:
                if len(units[a]) == len(units[b]) and units[a] @ units[b] >= 0.98:
                    near[a].add(b)
    out = {}
    for i in units:
        seen, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        out[i] = (len(near[i]), min(seen), min(seen) == i)
    return out


def result(spark, rows):
    table = spark.createDataFrame([(i, v, k, "x", 1) for i, v, k in rows], SCHEMA)
    return {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_duplicate_vectors(table).collect()}


@pytest.mark.parametrize("block", [1024, 16])
def test_links_and_groups_match_brute_force(spark, monkeypatch, block):
    # Small blocks cut the clusters into many tiles, as a crowded cap of a large table is.
    monkeypatch.setattr(similar_vectors, "BLOCK", block)
    random = np.random.default_rng(3)
    rows = []
    for centre in random.normal(size=(12, 24)):
        # Members of a cluster lie around the limit of 0.98, so links form chains.
        for _ in range(25):
            rows.append((len(rows), (centre + 0.12 * random.normal(size=24)).tolist(), len(rows) % 2))
    copies = rows[3][1]
    rows += [(1000 + k, copies, 1) for k in range(60)]
    rows += [
        (2000, None, 1), (2001, [], 1), (2002, [0.0] * 24, 1), (2003, [None] + copies[1:], 1), (2004, [math.nan] + copies[1:], 1),
        (2005, [math.inf] + copies[1:], 1), (2006, copies, None), (2007, copies, None), (2008, copies + [0.0], 1),
        (2009, [x * 1e300 for x in copies], 1), (2010, [2.0], 1), (2011, [5.0], 1), (2012, [-5.0], 1),
    ]
    want = expected([(i, [x / 1e300 for x in v] if i == 2009 else v, k) for i, v, k in rows])
    assert result(spark, rows) == want
    assert want[2009][0] >= 60 and want[2010][0] == 1


def test_repeated_rows_count_once_and_empty_tables_stay_empty(spark):
    assert result(spark, [(1, [1.0, 2.0], 0), (1, [1.0, 2.0], 0), (2, [2.0, 1.0], 0)]) == {1: (0, 1, True), 2: (0, 2, True)}
    assert result(spark, []) == {}


@pytest.mark.parametrize("words", [8, 64, 512])
def test_close_vectors_share_a_cap(words):
    random = np.random.default_rng(5)
    a, b = random.normal(size=(2, 4000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.98 * a + math.sqrt(1 - 0.98**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    first, second = (set(zip(*map(np.ndarray.tolist, caps(v, words)), strict=True)) for v in (a, b))
    shared = {row for row, _ in first & second}
    assert len(shared) >= 3996
