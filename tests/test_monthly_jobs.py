"""Monthly jobs on a small log made up for the tests: one stay crosses a month end, one has no site."""

import random
from datetime import date, datetime, timedelta
from statistics import mean, median

import pytest
from pyspark.sql import functions as F
from edflow.operators import logparse
from edflow.plans import delay_summary, schemas
from edflow.plans.warehouse import Warehouse
from edflow.plans.workspace import new_run_folder
from tests.conftest import rows

AS_OF = datetime(2025, 2, 28)
LOG = [
    ("202501312331", "12-1", "DATERDV:20250131233000"),
    ("202501312332", "12-1", "UFACTE:E1"),
    ("202501312341", "12-1", "HPECIAO:31/01/2025 23:40"),
    ("202502010105", "12-1", "DIAGP:J10"),
    ("202502010111", "12-1", "DHSORTIESAU:01/02/2025 01:10"),
    ("202502101001", "13-1", "DATERDV:20250210100000"),
]
REGISTRY = [
    ("12", "12-1", "S1", "31/01/2025", "23:30", "31/01/2025 23:30"),
    ("13", "13-1", "S2", "10/02/2025", "10:00", "10/02/2025 10:00"),
]


@pytest.fixture(scope="module")
def inputs(spark):
    lines = [(k, f"{at}U1@W1 ENR {visit} {text}") for k, (at, visit, text) in enumerate(LOG, 1)]
    return {
        "raw_log": spark.createDataFrame([*lines, lines[0]], schemas.RAW_LOG),
        "registry": spark.createDataFrame(REGISTRY, schemas.REGISTRY),
        "units": spark.createDataFrame([("E1", "VLR", "SAU")], schemas.UNITS),
        "boxes": spark.createDataFrame([("VLR", "B1", "BOX_CS", "00:00", "23:59")], schemas.BOXES),
    }


def _mart(spark, wh, name, *cols):
    return rows(spark.read.parquet(wh.mart(name)), *cols)


def test_delays_add_up_from_stored_counts(spark):
    # Made-up stays of two months; the first month is loaded twice, with other values at first.
    rnd = random.Random(2)
    names = [f.name for f in schemas.STAYS]
    data = []
    for k in range(300):
        stay = dict.fromkeys(names) | {"site": rnd.choice(["A", None]), "stay_id": str(k), "source_month": rnd.choice(["2025-01", "2025-02"])}
        stay |= {"arrived_at": rnd.choice([None, datetime(2025, 1, 27, 5), datetime(2025, 1, 31, 23), datetime(2025, 2, 2, 1)]), "d_triage": rnd.choice([None, -4, 7, 8, 30, 31])}
        data.append(stay)
    stays = spark.createDataFrame([tuple(s[n] for n in names) for s in data], schemas.STAYS)
    wh = Warehouse(new_run_folder(spark, "t-delays"))
    delay_summary.load_months(stays.withColumn("d_triage", F.lit(99).cast("long")), wh, ["2025-01"])
    for month in ("2025-02", "2025-01"):
        delay_summary.load_months(stays, wh, [month])
    groups = {}
    for s in data:
        at, value = s["arrived_at"], s["d_triage"]
        if at and value is not None:
            day = datetime(at.year, at.month, at.day)
            for grain, period in (("day", day), ("week", day - timedelta(days=day.weekday())), ("month", day.replace(day=1))):
                groups.setdefault((s["site"], grain, period, "d_triage"), []).append(value)
    want = {}
    for key, values in groups.items():
        values.sort()
        rank = lambda q: float(values[int((len(values) - 1) * q + 0.5)])
        want[key] = (len(values), pytest.approx(mean(values)), median(values), rank(0.25), rank(0.75))
    assert {tuple(r)[:4]: tuple(r)[4:] for r in delay_summary.delay_rollup(spark, wh).collect()} == want


def test_events_of_some_months_equal_those_of_all(spark, inputs):
    every = logparse.log_events(inputs["raw_log"])
    some = logparse.log_events(inputs["raw_log"], months=["2025-02"])
    assert rows(some, "record_id") == rows(every.where("month = '2025-02'"), "record_id") == [(4,), (5,), (6,)]
    assert logparse.log_events(inputs["raw_log"], months=[]).count() == 0
