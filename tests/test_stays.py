"""Stay table: milestones, dispositions, delays and the per-visit pre-aggregation."""

from datetime import datetime

from pyspark.sql import functions as F

from edflow.operators import stays


def test_classify_disposition(spark):
    texts = ["Hospitalisation", "Domicile", "Transfert", "sans hospitalisation", "Fugue", None, "Retour à domicile"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(stays.classify_disposition("t")).collect()]
    assert got == [True, False, False, True, None, None, False]


def test_delays_golden(spark):
    a = datetime(2025, 1, 1, 10, 0, 30)
    df = spark.createDataFrame(
        [(a, datetime(2025, 1, 1, 10, 15)), (a, datetime(2025, 1, 1, 10, 15, 30)), (a, datetime(2025, 1, 1, 9, 59))],
        "arrived_at timestamp_ntz, triaged_at timestamp_ntz",
    )
    for c in ("physician_at", "decided_at", "left_at"):
        df = df.withColumn(c, F.lit(None).cast("timestamp_ntz"))
    df = df.withColumn("is_admitted", F.lit(None).cast("boolean"))
    got = [(r["d_triage"], r["triage_lt15"]) for r in stays.add_delays(df).collect()]
    assert got == [(14, True), (15, False), (-1, True)]


def test_stay_table_merges_visits_and_keeps_empty_details(spark):
    # Made-up events of two visits of one stay, one visit matched twice, and an unreadable exit.
    ev = spark.createDataFrame(
        [
            (1, "1-1", "DATERDV", "20250101100000", datetime(2025, 1, 1, 10, 0)),
            (2, "1-1", "HPECIAO", "01/01/2025 10:20", datetime(2025, 1, 1, 10, 21)),
            (3, "1-2", "DATERDV", "20250101095000", datetime(2025, 1, 1, 10, 1)),
            (4, "1-2", "DHSORTIESAU", "soon", datetime(2025, 1, 1, 12, 0)),
            (5, "1-2", "MODEDESORTIE", "Domicile", datetime(2025, 1, 1, 12, 0)),
            (6, "1-1", "REALSORTIE", "Hospitalisation", datetime(2025, 1, 1, 12, 1)),
        ],
        "record_id bigint, visit_key string, code string, detail string, logged_at timestamp_ntz",
    )
    sites = spark.createDataFrame(
        [("1-1", "S1", "1-1", False, "U", "VLR", "SAU"), ("1-2", "S1", "1-1", True, "U", "VLR", "SAU"),
         ("1-2", "S1", "1-1", True, "U", "VLR", "SAU")],
        "visit_key string, stay_id string, corrected_key string, key_differs boolean, unit string, site string, unit_type string",
    )
    (r,) = stays.stay_table(ev, sites).collect()
    assert r["arrived_at"] == datetime(2025, 1, 1, 9, 50) and r["triaged_at"] == datetime(2025, 1, 1, 10, 20)
    assert r["is_finished"] and r["left_at"] is None and not r["has_diagnosis"]
    assert r["disposition_raw"] == "Domicile" and r["is_admitted"] is False and r["d_triage"] == 30
