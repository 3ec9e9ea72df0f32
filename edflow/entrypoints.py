"""Ready-made reports and jobs over an input folder: ``fn(spark, root) -> DataFrame``.

``root`` holds the input tables as ``<root>/<name>.parquet`` (raw_log,
registry, units, boxes, staff_roles).  Report functions return lazy
DataFrames; job functions write their tables into a fresh folder under the
session's ``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from edflow.config import CODES, REPORT_AS_OF, PeriodQuery
from edflow.functions.times import event_time
from edflow.operators import activity, flow, forecast, identity, kpis, logparse, normalize, occupancy, quality, rejects, staffing, stays
from edflow.plans import batches, delay_summary, gold, ingest, refresh, silver
from edflow.plans.model import StayModel, load_inputs
from edflow.plans.warehouse import Warehouse
from edflow.plans.workspace import new_run_folder
from edflow.sources.tables import read_input

WEEKLY_VIEW = PeriodQuery(
    period="week", sites=("VLR", "MRN"), start=datetime(2024, 11, 1), end=datetime(2025, 3, 1)
)
# First day of the arrivals learnt from, first day forecast, and the day after the last.
FORECAST_DATES = (date(2024, 10, 1), date(2025, 3, 1), date(2025, 4, 1))
DUPLICATE_CHECKS = (
    ("raw_log", ("record_id",)),
    ("registry", ("stay_id",)),
    ("registry", ("patient_id", "visit_key")),
    ("registry", ("patient_id", "iep")),
    ("units", ("unit",)),
    ("boxes", ("site", "box")),
    ("staff_roles", ("user_id",)),
    ("stay_table", ("site", "stay_id")),
)


def _model(spark: SparkSession, root: str, *more: str, gathers=()) -> StayModel:
    return StayModel.from_root(spark, root, *more, gathers=tuple(gathers))


def _stays(spark: SparkSession, root: str, *more: str) -> StayModel:
    """A model that can build the stay table."""
    return _model(spark, root, *more, gathers=stays.STAY_ATTRIBUTES)


# --- parsing and normalization -------------------------------------------------

def decode_escapes(spark: SparkSession, root: str) -> DataFrame:
    return logparse.decoded_lines(read_input(spark, root, "raw_log"))


def parse_log(spark: SparkSession, root: str) -> DataFrame:
    return logparse.parse_log(logparse.spread(read_input(spark, root, "raw_log")))


def normalize_columns(spark: SparkSession, root: str) -> DataFrame:
    return normalize.normalize_columns(read_input(spark, root, "registry"), normalize.REGISTRY_RULES)


def split_visit_key(spark: SparkSession, root: str) -> DataFrame:
    return normalize.split_visit_key(read_input(spark, root, "registry"))


def refine_codes(spark: SparkSession, root: str) -> DataFrame:
    return normalize.refine_codes(_model(spark, root).events)


def parse_event_times(spark: SparkSession, root: str) -> DataFrame:
    ev = _model(spark, root).events_for(CODES.milestones().values())
    return ev.select("record_id", "code", "detail", event_time("detail").alias("event_at"))


# --- ingest jobs ---------------------------------------------------------------

def ingest_log_batch(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(new_run_folder(spark, "log-batches"))
    ingest.write_log_batches(read_input(spark, root, "raw_log"), wh)
    return spark.read.schema(ingest.schemas.LOG_BATCHES).parquet(wh.log_batches)


def pending_batches(spark: SparkSession, root: str) -> DataFrame:
    return batches.pending_batches(read_input(spark, root, "raw_log"), cursor=0)


def ingest_log_month(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(new_run_folder(spark, "log-events"))
    ingest.write_log_events(logparse.log_events(read_input(spark, root, "raw_log")), wh)
    return ingest.read_events(wh, spark)


def ingest_registry_month(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(new_run_folder(spark, "registry-months"))
    ingest.write_registry_months(read_input(spark, root, "registry"), wh)
    return ingest.read_registry_months(wh, spark)


def clean_units(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(new_run_folder(spark, "units"))
    ingest.write_units(read_input(spark, root, "units"), wh)
    return spark.read.parquet(wh.units)


def clean_boxes(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(new_run_folder(spark, "boxes"))
    ingest.write_boxes(read_input(spark, root, "boxes"), wh)
    return spark.read.parquet(wh.boxes)


# --- identity ------------------------------------------------------------------

def arrival_anchor(spark: SparkSession, root: str) -> DataFrame:
    return identity.arrival_anchor(_model(spark, root).events_for([CODES.arrival], distinct=False))


def match_stays(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).matches


def attach_stay_id(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).with_stay_id


def pick_unit(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).picks


def attach_units(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).enriched


def stay_table(spark: SparkSession, root: str) -> DataFrame:
    return _stays(spark, root).stays


def conflicting_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return quality.conflicting_arrivals(_model(spark, root).events_for([CODES.arrival]))


def match_quality(spark: SparkSession, root: str) -> DataFrame:
    return quality.match_quality(_model(spark, root).matches)


def classify_dispositions(spark: SparkSession, root: str) -> DataFrame:
    return stays.disposition_classes(_stays(spark, root).stays)


# --- period measures -----------------------------------------------------------

def triage_wait_daily(spark: SparkSession, root: str) -> DataFrame:
    return kpis.triage_wait(_stays(spark, root).stays, kpis.DAY)


def arrivals_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return kpis.arrivals_by_hour(_stays(spark, root).stays)


def _level_distribution(spark, root, attr: str, out: str) -> DataFrame:
    levels = _model(spark, root, gathers=("arrived_at", attr)).attributes
    return kpis.level_distribution(levels, attr, out, kpis.DAY).select("site", "period", out, "n")


def age_distribution(spark: SparkSession, root: str) -> DataFrame:
    return _level_distribution(spark, root, "age_text", "age")


def triage_distribution(spark: SparkSession, root: str) -> DataFrame:
    return _level_distribution(spark, root, "triage_text", "triage_level")


def waiting_counts(spark: SparkSession, root: str) -> DataFrame:
    return kpis.waiting_counts(_stays(spark, root).stays, kpis.DAY)


def admission_rate(spark: SparkSession, root: str) -> DataFrame:
    return kpis.admission_rate(_stays(spark, root).stays, kpis.DAY)


def daily_site_overview(spark: SparkSession, root: str) -> DataFrame:
    return kpis.daily_overview(_stays(spark, root).stays, kpis.DAY)


def arrivals_by_week(spark: SparkSession, root: str) -> DataFrame:
    return kpis.arrivals_by_period(_stays(spark, root).stays, WEEKLY_VIEW, require_arrival=True)


def length_of_stay(spark: SparkSession, root: str) -> DataFrame:
    """Discharged stays per site, arrival day and length-of-stay band, with each band's share."""
    return kpis.stay_length_bands(_stays(spark, root).stays, kpis.DAY)


# --- presence, rooms and staff -------------------------------------------------

def hourly_census(spark: SparkSession, root: str) -> DataFrame:
    return occupancy.hourly_census(_stays(spark, root).stays, REPORT_AS_OF)


def hourly_capacity(spark: SparkSession, root: str) -> DataFrame:
    return occupancy.hourly_capacity(normalize.clean_boxes(read_input(spark, root, "boxes")))


def hourly_capacity_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Open consultation and resuscitation rooms, each on their own."""
    return occupancy.hourly_capacity(normalize.clean_boxes(read_input(spark, root, "boxes")), by_category=True)


def last_location(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root, "boxes", gathers=("last_location",))
    return occupancy.last_location(m.attributes, m.clean_boxes)


def location_intervals(spark: SparkSession, root: str) -> DataFrame:
    m = _stays(spark, root, "boxes")
    return occupancy.location_intervals(m.enriched_for([CODES.location]), m.clean_boxes, m.stays)


def hourly_occupancy(spark: SparkSession, root: str) -> DataFrame:
    return occupancy.hourly_occupancy(location_intervals(spark, root))


def occupancy_rate(spark: SparkSession, root: str) -> DataFrame:
    return occupancy.occupancy_rate(hourly_occupancy(spark, root), hourly_capacity(spark, root))


def hourly_staff(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root, "staff_roles")
    # Users are counted once an hour, so repeated log rows needn't be dropped first.
    acts = staffing.staff_actions(logparse.log_events(m.raw_log, distinct=False), m.staff_roles)
    return staffing.hourly_staff(identity.attach_units(acts, m.sites), m.staff_roles)


def staffing_ratios(spark: SparkSession, root: str) -> DataFrame:
    return staffing.staffing_ratios(hourly_census(spark, root), hourly_staff(spark, root))


# --- patient flow ---------------------------------------------------------------

def unit_transfer_paths(spark: SparkSession, root: str) -> DataFrame:
    """Care units that each stay passed through."""
    m = _model(spark, root)
    rows = identity.attach_stay_id(m.events_for([CODES.unit], distinct=False), m.matches)
    return flow.unit_transfer_paths(rows, m.clean_units)


def return_visits(spark: SparkSession, root: str) -> DataFrame:
    """Patients who come back within 72 hours of a discharge without admission."""
    m = _stays(spark, root)
    return flow.return_visits(m.stays, m.matches)


def late_entry_report(spark: SparkSession, root: str) -> DataFrame:
    """Milestones typed in over an hour after the event, per user and day."""
    return flow.late_entry_report(logparse.log_events(read_input(spark, root, "raw_log"), list(CODES.milestones().values())))


def unit_activity(spark: SparkSession, root: str) -> DataFrame:
    """Monthly stays, admissions and median length of each care unit, under every rule that credits stays to units."""
    m = _stays(spark, root)
    return activity.unit_activity(identity.visit_links(m.matches), m.unit_candidates, m.stays_of_all_sites)


def arrivals_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Hourly arrivals expected in March 2025 from the five months before it, beside the actual ones.

    The fitted rates and the forecast's errors are stored beside each other in a new folder.
    """
    folder = new_run_folder(spark, "forecast")
    kpis.arrivals_by_period(_stays(spark, root).stays, kpis.HOUR).write.parquet(f"{folder}/arrivals")
    arrivals = spark.read.parquet(f"{folder}/arrivals")
    first, start, end = FORECAST_DATES
    forecast.fit_arrivals(arrivals, first, start).write.parquet(f"{folder}/model")
    expected = forecast.forecast_arrivals(spark.read.parquet(f"{folder}/model"), arrivals, start, end)
    forecast.forecast_errors(expected).coalesce(1).write.parquet(f"{folder}/errors")
    return expected.select("site", "period", "n_arrivals", "expected")


# --- quality reports -----------------------------------------------------------

def input_rejects(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Log and registry text that can't be read, put into a quarantine table; ``strict`` fails if there is any."""
    rejected = rejects.find_rejects(read_input(spark, root, "raw_log"), read_input(spark, root, "registry"))
    return rejects.quarantine(rejected, new_run_folder(spark, "rejects"), strict)


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    tables = load_inputs(spark, root)
    tables["stay_table"] = _stays(spark, root).stays
    return quality.duplicate_keys(tables, DUPLICATE_CHECKS)


def table_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.table_summary(load_inputs(spark, root))


# --- silver and gold jobs ------------------------------------------------------

def build_silver(spark: SparkSession, root: str, wh: Warehouse, as_of: datetime = REPORT_AS_OF, run_id: str = "full") -> DataFrame:
    """Write events, registry months, units and every silver month into ``wh``; returns silver."""
    return build_silver_from(load_inputs(spark, root), wh, as_of, run_id)


def build_silver_from(t: dict, wh: Warehouse, as_of: datetime, run_id: str, months=None, events: DataFrame | None = None) -> DataFrame:
    """As :func:`build_silver`, from input DataFrames; ``months`` limits the silver months built.

    ``events`` are the log's, where they are stored already; they are read there and not written again.
    """
    spark = t["raw_log"].sparkSession
    if events is None:
        ingest.write_log_events(logparse.log_events(t["raw_log"]), wh)
        events = ingest.read_events(wh, spark)
    ingest.write_registry_months(t["registry"], wh)
    ingest.write_dimensions(t["units"], t["boxes"], wh)
    reg = ingest.read_registry_months(wh, spark)
    all_months = silver.registry_month_list(reg)
    months = all_months if months is None else [m for m in all_months if m in set(months)]
    silver.write_silver_months(events, reg, spark.read.parquet(wh.units), wh, months, as_of, run_id)
    return silver.read_silver(wh, spark)


def delay_rollup(spark: SparkSession, root: str) -> DataFrame:
    """All stay delays per site and day, week and month, from a summary that each month of stays is added to."""
    wh = Warehouse(new_run_folder(spark, "delay-summary"))
    stays_df = build_silver(spark, root, wh)
    for month in sorted(r["source_month"] for r in stays_df.select("source_month").distinct().collect()):
        delay_summary.load_months(stays_df, wh, [month])
    return delay_summary.delay_rollup(spark, wh)


def marts_from_silver(stays_df: DataFrame, wh: Warehouse, computed_at: datetime, as_of: datetime = REPORT_AS_OF) -> None:
    """Write the four marts of a silver table into ``wh``."""
    capacity = occupancy.hourly_capacity(stays_df.sparkSession.read.parquet(wh.boxes))
    gold.write_marts(stays_df, capacity, wh, as_of, computed_at)


def silver_stays(spark: SparkSession, root: str) -> DataFrame:
    return build_silver(spark, root, Warehouse(new_run_folder(spark, "silver")))


def _gold(spark: SparkSession, root: str, mart: str) -> DataFrame:
    wh = Warehouse(new_run_folder(spark, f"gold-{mart}"))
    stays_df = build_silver(spark, root, wh)
    capacity = occupancy.hourly_capacity(spark.read.parquet(wh.boxes))
    gold.write_marts(stays_df, capacity, wh, REPORT_AS_OF, REPORT_AS_OF, names=(mart,))
    return spark.read.parquet(wh.mart(mart)).drop("month")


def gold_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return _gold(spark, root, "arrivals").select("site", "period", "n_arrivals", "computed_at")


def gold_delays(spark: SparkSession, root: str) -> DataFrame:
    return _gold(spark, root, "delays")


def gold_quality(spark: SparkSession, root: str) -> DataFrame:
    return _gold(spark, root, "quality").select("site", "period", "share_no_diagnosis", "share_no_severity", "computed_at")


def gold_crowding(spark: SparkSession, root: str) -> DataFrame:
    return _gold(spark, root, "crowding").select(
        "site", "date", "hour", "n_patients", "capacity", "crowding", "computed_at"
    )


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_profile(silver_stays(spark, root))


def full_rebuild(spark: SparkSession, root: str) -> DataFrame:
    t = load_inputs(spark, root)
    wh = Warehouse(new_run_folder(spark, "rebuild"))
    return refresh.full_rebuild(t["raw_log"], t["registry"], t["units"], t["boxes"], wh, REPORT_AS_OF, "full")


def refresh_recent_months(spark: SparkSession, root: str) -> DataFrame:
    """Full build, then the periodic refresh of the two months ending at the reporting clock."""
    t = load_inputs(spark, root)
    wh = Warehouse(new_run_folder(spark, "refresh"))
    refresh.full_rebuild(t["raw_log"], t["registry"], t["units"], t["boxes"], wh, REPORT_AS_OF, "full")
    months = refresh.recent_months(REPORT_AS_OF, 2)
    refresh.refresh_recent(t["raw_log"], t["registry"], t["units"], t["boxes"], wh, REPORT_AS_OF, "refresh", months=months)
    return silver.read_silver(wh, spark, months)

