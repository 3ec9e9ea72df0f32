"""Versioned tables: keep the newest row per key after appending a reload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_version(stored: DataFrame, reload: DataFrame, keys, newest_first: list[Column]) -> DataFrame:
    """Union ``reload`` into ``stored`` and keep, per key (nulls equal), the first row by ``newest_first``.

    Planned as a per-key top-1 (``row_number() == 1``), which Spark runs as a
    group limit on each side of the shuffle.  Rows identical to a kept row
    collapse, so merging the same reload twice changes nothing.
    """
    both = stored.unionByName(reload)
    order = list(newest_first) + [F.col(c).asc_nulls_first() for c in both.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*order)
    return both.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


STAY_VERSION_KEY = ("site", "arrived_at", "stay_id")
MART_VERSION_KEY = ("site", "period")


def latest_stays(stored: DataFrame, reload: DataFrame, keys=STAY_VERSION_KEY) -> DataFrame:
    """Newest stay row per (site, arrived_at, stay_id): greatest load time, then greatest source month."""
    return latest_version(stored, reload, list(keys), [F.desc("ingested_at"), F.desc("source_month")])


def latest_mart_rows(stored: DataFrame, reload: DataFrame, keys=MART_VERSION_KEY) -> DataFrame:
    """Newest mart row per key by compute time."""
    return latest_version(stored, reload, list(keys), [F.desc("computed_at")])
