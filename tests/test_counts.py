"""Counts, rates and quality reports on small rows made up for the tests."""

from datetime import date, datetime

from edflow.config import CODES
from edflow.operators import kpis, normalize, occupancy, quality
from tests.conftest import rows

DAY = datetime(2025, 1, 1)
AT = datetime(2025, 1, 1, 10, 5)


def test_billing_codes_are_split(spark):
    codes = [(1, "FIN ACTES_B123"), (2, "ACTES_12"), (3, "DIAG_0456"), (4, None), (5, "FIN DIAG")]
    got = rows(normalize.refine_codes(spark.createDataFrame(codes, "record_id long, code string")), "record_id", "refined_code", "code_prefix", "code_part")
    assert got == [(1, "ACTES", "FIN", "B123"), (2, "ACTES_12", None, None), (3, "DIAG", None, "0456"), (4, None, None, None), (5, "FIN DIAG", None, None)]


def test_arrivals_are_pooled_by_hour_of_day(spark):
    stays = [("A", "1", AT), ("A", "1", AT), ("A", "2", datetime(2025, 1, 2, 10, 59)), ("A", "3", None), (None, "4", AT)]
    got = kpis.arrivals_by_hour(spark.createDataFrame(stays, "site string, stay_id string, arrived_at timestamp_ntz"))
    assert rows(got) == [(None, 10, 1), ("A", None, 1), ("A", 10, 2)]


def test_levels_are_the_first_number_of_their_text(spark):
    levels = [("A", AT, "34 years 2 months"), ("A", AT, "age 34"), ("A", AT, "none"), ("A", AT, None), ("A", None, "5")]
    got = kpis.level_distribution(spark.createDataFrame(levels, "site string, arrived_at timestamp_ntz, age_text string"), "age_text", "age")
    assert rows(got) == [("A", None, 5, 1), ("A", DAY, None, 2), ("A", DAY, 34, 2)]


def test_only_open_stays_wait(spark):
    stays = [("A", AT, None, None, None), ("A", AT, None, AT, None), ("A", AT, None, AT, AT), ("A", AT, AT, None, None)]
    got = kpis.waiting_counts(spark.createDataFrame(stays, "site string, arrived_at timestamp_ntz, left_at timestamp_ntz, triaged_at timestamp_ntz, physician_at timestamp_ntz"))
    assert rows(got) == [("A", DAY, 3, 1, 2)]


def test_occupancy_rate_is_zero_without_capacity(spark):
    occupied = spark.createDataFrame([("A", date(2025, 1, 1), 10, 6), ("B", date(2025, 1, 1), 10, 6)], "site string, date date, hour int, occupied_boxes long")
    got = occupancy.occupancy_rate(occupied, spark.createDataFrame([("A", 10, 4)], "site string, hour int, capacity long"))
    assert rows(got, "site", "capacity", "occupancy_rate") == [("A", 4, 1.5), ("B", 0, 0.0)]


def test_the_last_room_has_a_row_for_each_category(spark):
    latest = spark.createDataFrame([("A", "1", (AT, "R1")), ("A", "2", (AT, "R9")), ("A", "3", None)], "site string, stay_id string, last_location struct<at: timestamp_ntz, v: string>")
    boxes = spark.createDataFrame([("A", "R1", "X"), ("A", "R1", "Y"), ("A", "R1", "Y"), ("B", "R9", "Z")], "site string, box string, category string")
    assert rows(occupancy.last_location(latest, boxes)) == [("A", "1", AT, "R1", "X"), ("A", "1", AT, "R1", "Y"), ("A", "2", AT, "R9", None)]


def test_visits_with_several_arrival_texts_are_listed(spark):
    events = [(2, "p", "k1", CODES.arrival, "b"), (1, "p", "k1", CODES.arrival, "a"), (3, "p", "k2", CODES.arrival, "a"), (4, "p", "k2", CODES.arrival, "a"), (5, "p", "k2", "OTHER", "b")]
    got = quality.conflicting_arrivals(spark.createDataFrame(events, "record_id long, patient_id string, visit_key string, code string, detail string"))
    assert rows(got) == [("p", "k1", 2, "a")]


def test_null_rates_are_ranked_and_repeated_keys_counted(spark):
    table = spark.createDataFrame([(1, None, None), (1, "x", None), (None, "y", None), (None, "z", None)], "k long, b string, a string")
    assert rows(quality.null_profile(table, top=2)) == [("a", 1, 4, 1.0, 4), ("k", 2, 2, 0.5, 4)]
    got = quality.duplicate_keys({"t": table}, [("t", ("k",)), ("t", ("k", "gone"))])
    assert rows(got) == [("t", "k", 4, 2, 2, ""), ("t", "k,gone", None, None, None, "gone")]


def test_a_summary_shows_the_first_rows(spark):
    got = rows(quality.table_summary({"t": spark.createDataFrame([(2, "x"), (1, None), (3, "y")], "k long, b string")}, sample_rows=2))
    assert got == [("t", 3, "k:bigint, b:string", ['{"k":1,"b":null}', '{"k":2,"b":"x"}'])]
