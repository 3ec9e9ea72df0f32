"""Elapsed time in any session zone, patient flow measures, and the stored tables' one row per key."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from edflow.functions.times import elapsed_minutes
from edflow.operators import flow, occupancy
from tests.conftest import rows

NTZ = "timestamp_ntz"


@pytest.fixture(params=["UTC", "Europe/Paris", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_elapsed_time_does_not_depend_on_the_session_zone(spark, zone):
    df = spark.sql(
        "select timestamp_ntz'2025-03-30 03:30:00' a, timestamp_ntz'2025-03-30 04:30:00' b, timestamp_ntz'2025-03-30 01:30:00' c, timestamp_ntz'2025-03-28 04:31:30' d"
    )
    got = df.select(elapsed_minutes("a", "b"), elapsed_minutes("c", "a"), elapsed_minutes("b", "a"), elapsed_minutes("b", "d")).first()
    assert tuple(got) == (60, 60, -60, -2818)


def test_census_ticks_do_not_depend_on_the_session_zone(spark, zone):
    stays = spark.sql("select 'VLR' site, timestamp_ntz'2025-03-30 03:30:00' arrived_at, timestamp_ntz'2025-03-30 04:40:00' left_at")
    got = occupancy.hourly_census(stays, datetime(2025, 4, 1)).select("hour", "n_patients")
    assert rows(got) == [(3, 1), (4, 1)]


def test_capacity_needs_a_colon_and_counts_by_category(spark):
    boxes = spark.createDataFrame(
        [("A", "1", "BOX_CS", "08:30", "09:15"), ("A", "2", "SAUV", "9:00", "9:30"), ("A", "3", "BOX_CS", "0830", "0900"), ("A", "4", "SAUV", None, "10:00")],
        "site string, box string, category string, opens string, closes string",
    )
    assert rows(occupancy.hourly_capacity(boxes), "hour", "capacity") == [(8, 1), (9, 2)]
    assert rows(occupancy.hourly_capacity(boxes, by_category=True), "hour", "category", "capacity") == [(8, "BOX_CS", 1), (9, "BOX_CS", 1), (9, "SAUV", 1)]


def test_unit_paths_merge_repeats_and_find_the_first_short_stay(spark):
    log = [("s", 1, "E", 8), ("s", 2, "E", 9), ("s", 2, "E", 9), ("s", 3, "U", 10), ("s", 4, "U", 11), ("s", 5, "E", 12), ("s", 6, "U", 13), ("t", 7, "U", 8)]
    events = spark.createDataFrame([(s, r, "UFACTE", u, datetime(2025, 1, 1, h)) for s, r, u, h in log], f"stay_id string, record_id long, code string, detail string, logged_at {NTZ}")
    units = spark.createDataFrame([("E", "SAU"), ("E", None), ("U", "UHCD")], "unit string, unit_type string")
    assert rows(flow.unit_transfer_paths(events, units)) == [("s", ["E", "U", "E", "U"], 3, datetime(2025, 1, 1, 10)), ("t", ["U"], 0, None)]


def test_returns_within_72_hours_count_once_and_at_any_site(spark):
    at = lambda d, h: datetime(2025, 1, d, h)
    stays = spark.createDataFrame(
        [("A", "1", at(1, 8), at(1, 10), False), ("B", "2", at(4, 10), at(4, 12), True), ("A", "3", at(4, 9), None, None), ("A", "4", at(9, 8), at(9, 9), False)],
        f"site string, stay_id string, arrived_at {NTZ}, left_at {NTZ}, is_admitted boolean",
    )
    matches = spark.createDataFrame([("1", "7 "), ("2", "000000007"), ("3", "7"), ("4", "7"), (None, "7")], "stay_id string, patient_id string")
    assert rows(flow.return_visits(stays, matches)) == [("A", "2025-01", 2, 1, 0.5)]


def test_late_entries_are_reported_per_user_and_day(spark):
    typed = [("01/01/2025 08:00", 10), ("01/01/2025 08:00", 9), ("20250101070000", 12), ("soon", 12)]
    events = spark.createDataFrame([("U", "DATERDV", d, datetime(2025, 1, 1, h)) for d, h in typed], f"user_id string, code string, detail string, logged_at {NTZ}")
    assert rows(flow.late_entry_report(events).drop("day")) == [("U", 3, 2, 2 / 3, 210.0, 300)]
