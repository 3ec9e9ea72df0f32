"""Period measures, census, capacity, rooms and staffing against goldens and brute force."""

import random
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import numpy as np
from pyspark.sql import functions as F

from edflow.config import PeriodQuery
from edflow.operators import kpis, occupancy, staffing

STAY = "site string, stay_id string, arrived_at timestamp_ntz, left_at timestamp_ntz"


def test_delay_stats_golden(spark):
    a = datetime(2025, 1, 1, 10, 0)
    df = spark.createDataFrame(
        [("S", f"s{i}", a, d) for i, d in enumerate([10, 20, 30, 40, None])],
        "site string, stay_id string, arrived_at timestamp_ntz, d_triage bigint",
    )
    (r,) = kpis.triage_wait(df).collect()
    assert (r["n"], r["mean"], r["median"], r["q25"], r["q75"], r["share_lt15"]) == (4, 25.0, 25.0, 20.0, 30.0, 0.25)
    assert abs(r["std"] - 12.909944) < 1e-6


def _nearest(values, q):
    v = sorted(values)
    return float(v[int(np.floor((len(v) - 1) * q + 0.5))])


def test_quantiles_match_brute_force(spark):
    rnd = random.Random(7)
    data = [(rnd.choice(["A", "B", None]), rnd.randint(0, 3), rnd.choice([None, rnd.randint(-20, 400)])) for _ in range(3000)]
    df = spark.createDataFrame(data, "site string, g int, d bigint")
    got = {(r["site"], r["g"]): (r["d_q25"], r["d_q75"]) for r in kpis.nearest_rank_quantiles(df, ["site", "g"], ["d"]).collect()}
    groups = {}
    for s, g, d in data:
        if d is not None:
            groups.setdefault((s, g), []).append(d)
    assert got == {k: (_nearest(v, 0.25), _nearest(v, 0.75)) for k, v in groups.items()}


def test_admission_rate_never_nan(spark):
    t = datetime(2025, 1, 1, 10, 0)
    df = spark.createDataFrame(
        [("A", "1", t, t, True), ("A", "2", t, t, False), ("A", "3", t, t, None), ("B", "4", t, t, None)],
        STAY + ", is_admitted boolean",
    )
    got = {r["site"]: r["admission_rate"] for r in kpis.admission_rate(df).collect()}
    assert got == {"A": 0.5, "B": None}


def test_site_and_window_filters(spark):
    t = datetime(2025, 1, 1, 10, 0)
    df = spark.createDataFrame([("A", "1", t, t), (None, "2", t, t), ("B", "3", t + timedelta(days=40), t)], STAY)
    assert kpis.filter_sites(df, None).count() == 3
    assert kpis.filter_sites(df, []).count() == 0
    assert kpis.filter_sites(df, ["A"]).count() == 1
    q = PeriodQuery(period="week", start=datetime(2025, 1, 1), end=datetime(2025, 2, 1))
    assert kpis.arrivals_by_period(df, q).count() == 2


def test_census_golden(spark):
    as_of = datetime(2025, 6, 1)
    df = spark.createDataFrame(
        [("A", "1", datetime(2025, 1, 1, 10, 50), datetime(2025, 1, 1, 12, 10)),
         ("B", "2", datetime(2025, 1, 1, 10, 0), datetime(2025, 1, 1, 9, 0)),
         ("C", "3", datetime(2025, 1, 1, 0, 0), datetime(2025, 1, 5, 4, 0))],
        STAY,
    )
    out = occupancy.hourly_census(df, as_of)
    got = {s: sorted((r["date"].day, r["hour"]) for r in out.where(F.col("site") == s).collect()) for s in "ABC"}
    assert got["A"] == [(1, 10), (1, 11)]
    assert got["B"] == [(1, 10)]
    assert len(got["C"]) == 73


def test_census_repeated_autumn_hour(spark):
    df = spark.createDataFrame([("A", "1", datetime(2024, 10, 27, 1, 30), datetime(2024, 10, 27, 3, 45))], STAY)
    got = sorted((r["hour"], r["n_patients"]) for r in occupancy.hourly_census(df, datetime(2025, 1, 1)).collect())
    assert got == [(1, 1), (2, 2), (3, 1)]


def test_capacity_golden(spark):
    boxes = spark.createDataFrame(
        [("A", "B1", "BOX_CS", "08:30", "10:15"), ("A", "B2", "SAUV", "20:00", "08:00"), ("A", "B3", "COULOIR", "00:00", "23:59"),
         ("A", "B4", "BOX_CS", "x", "10:00"), ("A", "B1", "BOX_CS", "09:00", "09:30")],
        "site string, box string, category string, opens string, closes string",
    )
    got = sorted((r["hour"], r["capacity"]) for r in occupancy.hourly_capacity(boxes).collect())
    assert got == [(8, 1), (9, 1), (10, 1)]


def test_crowding_and_staffing_ratios(spark):
    census = spark.createDataFrame([("A", datetime(2025, 1, 1).date(), 10, 6), ("Z", datetime(2025, 1, 1).date(), 10, 6)],
                                   "site string, date date, hour int, n_patients bigint")
    cap = spark.createDataFrame([("A", 10, 4)], "site string, hour int, capacity bigint")
    got = {r["site"]: r["crowding"] for r in occupancy.crowding(census, cap).collect()}
    assert got == {"A": 1.5, "Z": 0.0}
    staff = spark.createDataFrame([("A", datetime(2025, 1, 1).date(), 10, 2, 0)],
                                  "site string, date date, hour int, n_physicians bigint, n_nurses bigint")
    r = {x["site"]: x for x in staffing.staffing_ratios(census, staff).collect()}["A"]
    assert (r["patients_per_physician"], r["patients_per_nurse"], r["nurses_per_10_patients"]) == (3.0, None, 0.0)
    assert abs(r["physicians_per_10_patients"] - 3.333333) < 1e-6


def test_location_interval_golden(spark):
    moves = spark.createDataFrame(
        [("A", "S1", 1, "EVT_LOC", "BOX1", datetime(2025, 1, 1, 10, 0)),
         ("A", "S1", 2, "EVT_LOC", "CORR", datetime(2025, 1, 1, 10, 30))],
        "site string, stay_id string, record_id bigint, code string, detail string, logged_at timestamp_ntz",
    )
    boxes = spark.createDataFrame([("A", "BOX1", "BOX_CS"), ("A", "CORR", "COULOIR")], "site string, box string, category string")
    st = spark.createDataFrame([("A", "S1", datetime(2025, 1, 1, 13, 0))], "site string, stay_id string, left_at timestamp_ntz")
    (r,) = occupancy.location_intervals(moves, boxes, st).collect()
    assert (r["started_at"], r["ended_at"]) == (datetime(2025, 1, 1, 10, 0), datetime(2025, 1, 1, 13, 0))
    occ = sorted(x["hour"] for x in occupancy.hourly_occupancy(occupancy.location_intervals(moves, boxes, st)).collect())
    assert occ == [10, 11, 12, 13]


def test_room_hours_match_brute_force(spark):
    # Made-up intervals around both clock changes; some overlap, touch or lie inside others, one has a mistyped exit.
    rnd = random.Random(8)
    zone, data = ZoneInfo("Europe/Paris"), []
    for start in (datetime(2024, 10, 26, 20), datetime(2025, 3, 29, 20)):
        for _ in range(120):
            a = start + timedelta(minutes=rnd.randint(0, 900))
            data.append((rnd.choice(["A", "B", None]), rnd.choice("xyz"), a, a + timedelta(minutes=rnd.choice([-5, 0, 30, 59, 60, 61, 200, 700]))))
    data.append(("far", "x", datetime(2025, 1, 1, 10, 30), datetime(2031, 1, 1, 10, 29)))
    busy = {}
    for site, box, a, b in data:
        tick, end = (t.replace(tzinfo=zone).astimezone(timezone.utc) for t in (a, b))
        while tick <= end:
            local = tick.astimezone(zone)
            busy.setdefault((site, local.date(), local.hour), set()).add(box)
            tick += timedelta(hours=1)
    df = spark.createDataFrame(data, "site string, box string, started_at timestamp_ntz, ended_at timestamp_ntz")
    got = {(r["site"], r["date"], r["hour"]): r["occupied_boxes"] for r in occupancy.hourly_occupancy(df).collect()}
    assert got == {k: len(v) for k, v in busy.items()}


def test_stay_length_bands_match_brute_force(spark):
    rnd = random.Random(3)
    t = datetime(2025, 1, 1, 8, 0)
    data = [(rnd.choice(["A", None]), f"s{i}", t + timedelta(days=rnd.randint(0, 2)), rnd.choice([None, -5, 100, 239, 240, 479, 480, 1439, 1440, 5000]))
            for i in range(400)]
    df = spark.createDataFrame(data, "site string, stay_id string, arrived_at timestamp_ntz, d_exit bigint")
    got = {(r["site"], r["period"], r["band"]): (r["n_stays"], round(r["share"], 9)) for r in kpis.stay_length_bands(df).collect()}
    want, totals = {}, {}
    for s, _, a, d in data:
        if d is None:
            continue
        band = "under_4h" if d < 240 else "4h_to_8h" if d < 480 else "8h_to_24h" if d < 1440 else "24h_and_more"
        day = datetime(a.year, a.month, a.day)
        want[(s, day, band)] = want.get((s, day, band), 0) + 1
        totals[(s, day)] = totals.get((s, day), 0) + 1
    assert got == {k: (n, round(n / totals[k[:2]], 9)) for k, n in want.items()}
