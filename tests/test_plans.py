"""Physical-plan checks: no Python UDFs or cartesian products; month filters reach the scan."""

from edflow import entrypoints as ep
from edflow.plans import ingest, silver
from edflow.plans.warehouse import Warehouse
from edflow.plans.workspace import new_run_folder
from edflow.operators import logparse

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_on_the_jvm(spark, data_dir):
    root = str(data_dir / "sf0.001")
    for name in ("stay_table", "triage_wait_daily", "hourly_census", "hourly_staff", "hourly_occupancy", "parse_log"):
        plan = _plan(getattr(ep, name)(spark, root))
        assert not any(b in plan for b in BANNED), name


def test_silver_month_prunes_event_partitions(spark, data_dir):
    root = str(data_dir / "sf0.001")
    wh = Warehouse(new_run_folder(spark, "t-plan"))
    raw = spark.read.parquet(f"{root}/raw_log.parquet")
    ingest.write_log_events(logparse.log_events(raw), wh)
    events = ingest.read_events(wh, spark)
    plan = _plan(silver.month_visits(events, ["2025-01"]))
    assert "PartitionFilters: [month" in plan and "IN (2025-01,2025-02)" in plan
    assert "PushedFilters" in plan and ("In(code" in plan or "EqualTo(code" in plan)
