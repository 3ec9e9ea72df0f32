"""Log-line parser: every branch of the layout, escapes, and malformed lines."""

from datetime import datetime

import pytest

from edflow.operators import logparse

HEAD = "202510011005ana@pc1 "

# (body, action, visit_key, code, detail, state)
CASES = [
    ("ENR 123-1 DATERDV:20251001100030", "ENR", "123-1", "DATERDV", "20251001100030", ""),
    ("ENR 123-1 HPECIAO:01@047@10@047@2025 10:14", "ENR", "123-1", "HPECIAO", "01/10/2025 10:14", ""),
    ("ENR   123-1  GRAV:Tri 3:::OK", "ENR", "123-1", "GRAV", "Tri 3", "OK"),
    ("ENR 123 BIO_A123 sodium", "ENR", "123", "BIO", "A123 sodium", ""),
    ("ENR 123-1 BIO_A123:high", "ENR", "123-1", "BIO_A123", "high", ""),
    ("ENR 123-1 EVT_LOC_1234", "ENR", "123-1", "EVT", "LOC_1234", ""),
    ("ENR 123-1 a@059@b/nl/c", "ENR", "123-1", None, "a;b\\nc", ""),
    ("ENR 123-1", "ENR", "123-1", None, None, ""),
    ("ENR note:hello", "ENR", None, "note", "hello", ""),
    ("LOGIN 3 sessions:2", "LOGIN", None, None, "3 sessions:2", ""),
    ("MediQual 123-1 k:v", "MediQual", "123-1", None, "k:v", ""),
    ("C:@092@tmp@092@INFOS_CACHE", "INFOS_CACHE", None, None, "C:\\tmp\\", ""),
    ("LOGOUT", "LOGOUT", None, None, None, ""),
]


@pytest.fixture(scope="module")
def parsed(spark):
    lines = [(i + 1, HEAD + c[0]) for i, c in enumerate(CASES)]
    return {r["record_id"]: r for r in logparse.parse_log(spark.createDataFrame(lines, "record_id bigint, line string")).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_layout_branches(parsed, i):
    body, action, key, code, detail, state = CASES[i]
    r = parsed[i + 1]
    assert (r["action"], r["visit_key"], r["code"], r["detail"], r["state"]) == (action, key, code, detail, state), body
    assert r["user_id"] == "ana" and r["workstation"] == "pc1"
    assert r["logged_at"] == datetime(2025, 10, 1, 10, 5)
    assert r["log_date"] == "20251001" and r["log_time"] == "1005"


def test_visit_parts_and_malformed_lines(spark):
    # Made-up lines for the test: a truncated header, no workstation, tabs and a no-break space, a null line.
    lines = [
        (1, "202410011711ZR8248 ENR 2452068-2 HPECINF:01@047@10@047@2024 16:54"),
        (2, "503130025IA5185@VLR-PC382 ENR 7449746-4 EVT_LOC:BOX22"),
        (3, "202410011758DJ4281@VLR-PC079 ENR 9233303-4 \tchute\u00a0 cephalee"),
        (4, None),
        (5, ""),
    ]
    out = {r["record_id"]: r for r in logparse.parse_log(spark.createDataFrame(lines, "record_id bigint, line string")).collect()}
    assert out[1]["workstation"] is None and out[1]["user_id"] == "ZR8248"
    assert out[1]["patient_id"] == "2452068" and out[1]["visit_id"] == "2"
    assert out[2]["logged_at"] is None and out[2]["logged_text"] == "5031-30-02 5I:A5"
    assert out[3]["detail"] == "chute cephalee" and out[3]["code"] is None
    assert out[4]["action"] is None and out[4]["state"] == "" and out[4]["logged_text"] is None
    assert out[5]["log_date"] == "" and out[5]["logged_at"] is None
    assert len(out) == 5


def test_log_events_dedupes_normalizes_and_drops_unreadable(spark):
    # Made-up rows: an exact repeat, a reused record number with another line, lower-case keys, a bad header.
    lines = [
        (1, "202410011000ab1234@pc1 enr 12-1 daterdv:20241001100000"),
        (1, "202410011000ab1234@pc1 enr 12-1 daterdv:20241001100000"),
        (1, "202410011000ab1234@pc1 ENR 12-1 DATERDV:20241001100100"),
        (2, "2024100110xxab@pc1 ENR 12-1 GRAV:Tri 2"),
        (3, None),
        (3, None),
    ]
    ev = logparse.log_events(spark.createDataFrame(lines, "record_id bigint, line string")).collect()
    assert sorted((r["record_id"], r["detail"]) for r in ev) == [(1, "20241001100000"), (1, "20241001100100")]
    assert {(r["user_id"], r["workstation"], r["action"], r["code"], r["month"]) for r in ev} == {
        ("AB1234", "PC1", "ENR", "DATERDV", "2024-10")
    }
    filtered = logparse.log_events(spark.createDataFrame(lines, "record_id bigint, line string"), codes=["GRAV"])
    assert filtered.count() == 0
    assert logparse.log_events(spark.createDataFrame(lines, "record_id bigint, line string"), codes=["DATERDV"]).count() == 2


def test_code_prefilter_is_a_superset(spark, data_dir):
    raw = spark.read.parquet(str(data_dir / "odd" / "raw_log.parquet"))
    codes = ["DATERDV", "HPECIAO", "UFACTE", "EVT_LOC", "MODEDESORTIE"]
    full = logparse.log_events(raw)
    exact = full.where(full.code.isin(*codes))
    fast = logparse.log_events(raw, codes=codes)
    assert exact.exceptAll(fast).count() == 0 and fast.exceptAll(exact).count() == 0


def test_log_time_equals_that_of_the_whole_parse(spark):
    # Lines made up for the test, with escapes and white space in and around the header.
    lines = [
        "202410010122TJ9283@VLR-PC223 ENR 6581185-6 AGERESU:2 ans", "2024\t10010122 x", "202410010122", "", None, " 202410010122TJ",
        "20241001@047@122AB x", "202413010122AB@X y", "@092@" * 14 + " x", "202410012522A@B c", "/nl/202410010122 x", "202410010122  A",
    ]
    raw = spark.createDataFrame(list(enumerate(lines)), "record_id bigint, line string")
    parsed = logparse.parse_log(raw).select("logged_at", logparse.log_time("line").alias("short")).collect()
    assert [r["short"] for r in parsed] == [r["logged_at"] for r in parsed]
    assert sum(r["short"] is not None for r in parsed) == 3
