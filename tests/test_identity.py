"""Visit anchoring, registry matching and unit choice."""

from datetime import datetime

from edflow.operators import identity, normalize
from tests.conftest import rows

EV = "record_id bigint, patient_id string, visit_key string, code string, detail string"


def test_anchor_takes_lowest_record(spark):
    ev = spark.createDataFrame(
        [(5, "123", "123-1", "DATERDV", "20251001100030"), (9, "123", "123-1", "DATERDV", "20251001110000"),
         (3, "124", "124-1", "DATERDV", "01/10/2025 10:00"), (4, "125", "125-1", "GRAV", "Tri 1")],
        EV,
    )
    got = {r["visit_key"]: (r["arrival_text"], r["arrival_minute"]) for r in identity.arrival_anchor(ev).collect()}
    assert got == {"123-1": ("20251001100030", datetime(2025, 10, 1, 10, 0)), "124-1": ("01/10/2025 10:00", None)}


def test_match_golden(spark):
    anchors = spark.createDataFrame(
        [("123", "123-1", "20251001100030", datetime(2025, 10, 1, 10, 0)),
         ("124", "124-1", "20251001100030", datetime(2025, 10, 1, 10, 0)),
         ("125", "125-1", "20251001100030", datetime(2025, 10, 1, 10, 0)),
         ("126", "126-1", "20251001100030", datetime(2025, 10, 1, 10, 0))],
        "patient_id string, visit_key string, arrival_text string, arrival_minute timestamp_ntz",
    )
    registry = spark.createDataFrame(
        [("000000123", "123-1", "S1", "01/10/2025", "10:00", ""), ("124 ", " 124-2", "S2", "01/10/2025", "10:00", ""),
         ("000000124", "124-3", "S3", "01/10/2025", "1000", ""), ("126", None, "S4", "01/10/2025", "10:00", "")],
        "patient_id string, visit_key string, stay_id string, arrival_date string, arrival_time string, arrival_text string",
    )
    got = rows(identity.match_stays(anchors, registry), "visit_key", "stay_id", "corrected_key", "key_differs", "registry_index")
    assert got == [("123-1", "S1", "123-1", False, 1), ("124-1", "S2", "124-2", True, 2), ("125-1", None, "125-1", None, None),
                   ("126-1", "S4", "126-1", None, None)]


def test_log_rows_get_their_stay_and_unmatched_ones_may_stay(spark):
    events = spark.createDataFrame([(1, " 1-1"), (2, "2-1"), (3, None)], "record_id bigint, visit_key string")
    matches = spark.createDataFrame(
        [("1-1", "S1", "1-2", True), ("1-1", "S2", "1-1", False), ("2-1", None, "2-1", None)],
        "visit_key string, stay_id string, corrected_key string, key_differs boolean",
    )
    matched = [(1, "S1", "1-2", True), (1, "S2", "1-1", False)]
    columns = ("record_id", "stay_id", "corrected_key", "key_differs")
    assert rows(identity.attach_stay_id(events, matches), *columns) == matched
    assert rows(identity.attach_stay_id(events, matches, keep_unmatched=True), *columns) == [*matched, (2, None, "2-1", None), (3, None, None, None)]


def test_split_visit_key(spark):
    reg = spark.createDataFrame(
        [(" 42 ", "42-7", "S"), ("42", "42", "S"), ("42", "42-x", "S"), ("42", "42-3-9", "S"), (None, None, "S")],
        "patient_id string, visit_key string, stay_id string",
    )
    got = rows(normalize.split_visit_key(reg), "patient_id", "key_prefix", "visit_index")
    assert got == [(None, None, None), ("000000042", "42", None), ("000000042", "42", None), ("000000042", "42", 3),
                   ("000000042", "42", 7)]


def test_pick_unit_strategies(spark):
    cand = spark.createDataFrame(
        [("K", "U1", "S1", "UHCD", 1, 5), ("K", "U2", "S1", "SAU", 3, 4)],
        "corrected_key string, unit string, site string, unit_type string, first_seen bigint, last_seen bigint",
    )
    got = {r["strategy"]: r["unit_type"] for r in identity.pick_unit(cand).collect()}
    assert got == {"first": "UHCD", "last": "UHCD", "SAU": "SAU", "PSY": "UHCD"}
    cand2 = spark.createDataFrame(
        [("K", "U1", "S1", "UHCD", 1, 1), ("K", "U2", "S1", "SAU", 3, 4)],
        "corrected_key string, unit string, site string, unit_type string, first_seen bigint, last_seen bigint",
    )
    assert {r["strategy"]: r["unit_type"] for r in identity.pick_unit(cand2).collect()}["last"] == "SAU"
