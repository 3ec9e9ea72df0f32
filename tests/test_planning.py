"""Unreadable input, unit activity, drifted loads and the arrivals forecast, on small rows made up for the tests."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from edflow.operators import activity, conform, forecast, rejects
from edflow.plans import schemas
from edflow.plans.workspace import new_run_folder
from tests.conftest import rows


def test_unreadable_text_is_listed_and_fails_a_strict_load(spark):
    log = [
        (1, "202501011000U@W ENR 12-1 DATERDV:20250101100000"), (2, "202501011000U@W ENR 12-x DATERDV:soon"),
        (3, "20250101"), (3, "20250101"), (4, None), (5, "202501011000U@W ENR 13 DATERDV:20250101100000"),
    ]
    registry = [("12", "12-1", "S1", "01/01/2025", "10:00", ""), ("12", " 12-b", "S2", "01/01/2025", "1000", ""), ("12", "12", "S3", None, "1000", "")]
    found = rejects.find_rejects(spark.createDataFrame(log, schemas.RAW_LOG), spark.createDataFrame(registry, schemas.REGISTRY))
    expected = [
        ("arrival", "12-x", "soon", 1), ("log_index", "12-x", "12-x", 1), ("log_time", "3", "20250101", 2),
        ("registry_index", "S2", "12-b", 1), ("registry_time", "S2", "01/01/2025 1000", 1),
    ]
    assert rows(rejects.quarantine(found, new_run_folder(spark, "t-rejects"))) == expected
    with pytest.raises(rejects.RejectedRecords):
        rejects.quarantine(found, new_run_folder(spark, "t-rejects"), strict=True)
    assert rejects.quarantine(found.where("false"), new_run_folder(spark, "t-rejects"), strict=True).count() == 0


def test_each_rule_credits_stays_to_units(spark):
    links = spark.createDataFrame([("S1", "k1"), ("S1", "k1"), ("S2", "k2"), ("S3", "k1")], "stay_id string, corrected_key string")
    candidates = spark.createDataFrame(
        [("k1", "A", 1, 9, "X", "SAU"), ("k1", "B", 2, 3, "X", "UHCD")],
        "corrected_key string, unit string, first_seen long, last_seen long, site string, unit_type string",
    )
    stays = spark.createDataFrame(
        [("S1", datetime(2025, 1, 1), True, 10), ("S2", datetime(2025, 1, 2), None, None), ("S3", datetime(2025, 1, 3), False, 21)],
        "stay_id string, arrived_at timestamp_ntz, is_admitted boolean, d_exit long",
    )
    got = activity.unit_activity(links, candidates, stays, ("last", "UHCD", "all"))
    a, b, none = ("2025-01", "A", "X", "SAU", 2, 1, 15.5), ("2025-01", "B", "X", "UHCD", 2, 1, 15.5), ("2025-01", None, None, None, 1, 0, None)
    assert rows(got) == [("UHCD", *none), ("UHCD", *b), ("all", *none), ("all", *a), ("all", *b), ("last", *none), ("last", *a)]
    with pytest.raises(ValueError, match="unknown unit strategy"):
        activity.unit_activity(links, candidates, stays, ("newest",))


@pytest.mark.parametrize("zone", ["UTC", "Europe/Paris"])
def test_drifted_loads_become_one_table(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        schema = schemas._schema("site string, stay_id string, left_at timestamp_ntz, disposition string")
        # The text names an hour that the clock change skips.
        old = spark.createDataFrame([("2025-03-30 02:30:00.000012", "1", "x"), (None, "2", None)], "left_at string, stay_id string, extra string").withColumn("site", F.lit(None))
        new = spark.sql("select 'A' site, 'dom' disposition, '3' stay_id, timestamp_ntz'2025-01-01 00:00:00' left_at")
        got = rows(conform.conform_loads([old, new], schema).withColumn("left_at", F.col("left_at").cast("string")), "stay_id", "site", "left_at", "disposition")
        assert got == [("1", None, "2025-03-30 02:30:00.000012", None), ("2", None, None, None), ("3", "A", "2025-01-01 00:00:00", "dom")]
        with pytest.raises(ValueError, match="left_at"):
            conform.conform_loads([new.drop("left_at")], schema)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_the_forecast_follows_the_daily_rhythm_and_never_looks_ahead(spark):
    at = F.to_date(F.lit("2025-01-01")).cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("id").cast("int"))
    seen = spark.range(24 * 42).select(F.lit("A").alias("site"), at.alias("period")).withColumn("n_arrivals", F.when(F.hour("period") >= 12, 6).otherwise(2).cast("long"))
    start, end = date(2025, 1, 29), date(2025, 2, 12)
    model = forecast.fit_arrivals(seen, date(2025, 1, 1), start)
    later = seen.withColumn("n_arrivals", F.when(F.col("period") >= F.lit("2025-01-29").cast("timestamp_ntz"), 900).otherwise(F.col("n_arrivals")).cast("long"))
    assert rows(model) == rows(forecast.fit_arrivals(later, date(2025, 1, 1), start))
    expected = forecast.forecast_arrivals(model, seen.where(F.hour("period") != 3), start, end)
    assert expected.count() == 24 * 14 and expected.where("n_arrivals = 0").count() == 14
    errors = {r["sites"]: r for r in forecast.forecast_errors(forecast.forecast_arrivals(model, seen, start, end)).collect()}
    assert errors["busy"]["forecast_error"] < 0.2 * errors["busy"]["baseline_error"] and errors["all"]["baseline_error"] == pytest.approx(4)
