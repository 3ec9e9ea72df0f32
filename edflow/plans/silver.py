"""Silver job: the monthly stay table.

Month M's stays are built from the registry rows arriving in M and the log
rows of months M and M + 1 (the lookahead keeps events of stays that cross
the month end).  All months are built together: what the log says about each
visit is reduced per log month, once, and serves that source month and the one
before.  The source month is part of every later key, so months never mix, and
the number of jobs doesn't grow with them.  A refresh rewrites only the
``source_month`` partitions it names.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edflow.config import CODES, ZONE, EventCodes
from edflow.functions.times import month_key
from edflow.operators import identity, normalize
from edflow.operators.stays import STAY_ATTRIBUTES, STAY_COLUMNS, merged_parts, stays_of_parts, visit_parts
from edflow.plans import schemas
from edflow.plans.warehouse import Warehouse
from edflow.plans.workspace import stored
from edflow.sources.tables import read_partitioned, replace_partitions, write_partitions


def next_month(month: str) -> str:
    """``yyyy-MM`` (or ``yyyy-MM-dd``) -> following ``yyyy-MM``."""
    y, m = int(month[:4]), int(month[5:7])
    return f"{y + (m == 12):04d}-{m % 12 + 1:02d}"


def previous_month(month: str) -> str:
    y, m = int(month[:4]), int(month[5:7])
    return f"{y - (m == 1):04d}-{(m - 2) % 12 + 1:02d}"


def month_of(key: str) -> str:
    """Accept ``yyyy-MM`` or ``yyyy-MM-dd`` partition keys."""
    return key[:7]


def stamp(df: DataFrame, values: dict) -> DataFrame:
    """Add caller-supplied lineage literals (load time, run id, partition key...)."""
    return df.withColumns({k: F.lit(v) for k, v in values.items()})


BY = ("source_month",)


def month_visits(events: DataFrame, months, codes: EventCodes = CODES) -> DataFrame:
    """:func:`edflow.operators.stays.visit_parts` per log month, for the log months that source months ``months`` read."""
    read = sorted({m for k in months for m in (month_of(k), next_month(k))})
    return visit_parts(events.where(F.col("month").isin(read)), STAY_ATTRIBUTES, codes, by=("month",))


def matched_months(visits: DataFrame, registry_months: DataFrame, months) -> tuple[DataFrame, DataFrame]:
    """Visits per source month, and their registry matches, from visits per log month."""
    months = sorted({month_of(m) for m in months})
    before = F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), -1), "yyyy-MM")
    served = visits.withColumn("source_month", F.explode(F.array("month", before))).where(F.col("source_month").isin(months))
    served = merged_parts(served, STAY_ATTRIBUTES, by=BY)
    registry = registry_months.where(F.col("month").isin(months)).withColumnRenamed("month", "source_month")
    return served, identity.match_stays(identity.visit_anchors(served, BY), registry, BY)


def month_stays(visits: DataFrame, matches: DataFrame, units: DataFrame, codes: EventCodes = CODES, zone: str = ZONE) -> DataFrame:
    """Stays of every source month from :func:`matched_months`."""
    candidates = identity.unit_candidates(visits, matches, normalize.clean_units(units), BY)
    sites = identity.visit_sites(matches, identity.pick_unit(candidates, ("SAU",), BY), BY)
    return stays_of_parts(visits, sites, codes, zone, BY)


def write_silver_months(
    events: DataFrame,
    registry_months: DataFrame,
    units: DataFrame,
    wh: Warehouse,
    months,
    ingested_at: datetime,
    run_id: str,
) -> None:
    """Rebuild and replace the silver partitions of ``months`` from the monthly event table."""
    if months:
        visits = stored(month_visits(events, months), "month-visits")
        write_silver_from_visits(visits, registry_months, units, wh, months, ingested_at, run_id)


def write_silver_from_visits(
    visits: DataFrame, registry_months: DataFrame, units: DataFrame, wh: Warehouse, months, ingested_at: datetime, run_id: str
) -> None:
    """As :func:`write_silver_months`, from the stored table of :func:`month_visits`.

    Report ``null_stay_ids`` counts per month the visits whose first arrival lies in it but that no registry row gives
    a stay id, so that the stay table lacks them.
    """
    months = sorted({month_of(m) for m in months})
    served, matches = matched_months(visits, registry_months, months)
    served, matches = stored(served, "source-visits"), stored(matches, "source-matches")
    rows = stamp(month_stays(served, matches, units), {"ingested_at": ingested_at, "run_id": run_id})
    rows = rows.select(*STAY_COLUMNS, F.col("ingested_at").cast("timestamp_ntz"), "run_id", "source_month")
    # Merging visits into stays has spread the rows over the tasks already.
    replace_partitions(rows, wh.stays, "source_month", months, sort_by=["site", "stay_id"], spread=False)
    unmatched = matches.where(F.col("stay_id").isNull() & (month_key("arrival_minute") == F.col("source_month")))
    counted = unmatched.groupBy("source_month").agg(F.count("*").alias("n_visits"))
    every = visits.sparkSession.createDataFrame([(m,) for m in months], "source_month string")
    report = every.join(counted, "source_month", "left").fillna(0, ["n_visits"])
    write_partitions(report.coalesce(1), wh.report("null_stay_ids"), "source_month")


def read_silver(wh: Warehouse, spark, months=None) -> DataFrame:
    return read_partitioned(spark, wh.stays, schemas.STAYS, "source_month", months).select(
        *STAY_COLUMNS, "ingested_at", "source_month", "run_id"
    )


def registry_month_list(registry_months: DataFrame) -> list[str]:
    """Months holding a registry arrival (a handful of values, which name the partitions to write)."""
    return sorted(r["month"] for r in registry_months.select("month").distinct().collect())
