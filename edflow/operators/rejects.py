"""Log and registry text that can't be read: found before a load, put aside, and fatal to a strict one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edflow.config import CODES, EventCodes
from edflow.functions.times import parse_day_month_year
from edflow.operators import identity, logparse, normalize


class RejectedRecords(ValueError):
    """A strict load met records that can't be read."""


def find_rejects(raw_log: DataFrame, registry: DataFrame, codes: EventCodes = CODES) -> DataFrame:
    """Unreadable text per check, item and value, with the number of rows that hold it.

    Checks: ``log_time`` (line headers), ``arrival`` (a visit's first arrival text), ``log_index`` and
    ``registry_index`` (the number after a visit key's dash), ``registry_time`` (arrival date and time).  Missing values
    aren't rejected.
    """
    lines = logparse.parse_log(raw_log).where("line is not null and logged_at is null")
    anchors = identity.arrival_anchor(logparse.log_events(raw_log, [codes.arrival], distinct=False), codes)
    keys = normalize.split_visit_key(registry)
    written = F.concat("arrival_date", F.lit(" "), "arrival_time")

    def found(check: str, rows: DataFrame, item: str, value) -> DataFrame:
        return rows.select(F.lit(check).alias("check"), F.col(item).cast("string").alias("item"), value.alias("value"))

    dashed = F.contains("visit_key", F.lit("-"))
    rejects = [
        found("log_time", lines, "record_id", F.col("line")),
        found("arrival", anchors.where("arrival_text is not null and arrival_minute is null"), "visit_key", F.col("arrival_text")),
        found("log_index", anchors.where(dashed & normalize.visit_index("visit_key").isNull()), "visit_key", F.col("visit_key")),
        found("registry_index", keys.where(dashed & F.col("visit_index").isNull()), "stay_id", F.col("visit_key")),
        found("registry_time", registry.where(written.isNotNull() & parse_day_month_year(written, padded=True).isNull()), "stay_id", written),
    ]
    every = rejects[0]
    for rows in rejects[1:]:
        every = every.unionByName(rows)
    return every.groupBy("check", "item", "value").agg(F.count("*").alias("n_rows"))


def quarantine(rejects: DataFrame, path: str, strict: bool = False) -> DataFrame:
    """Write the rejects to a new table at ``path`` and read them back; ``strict`` raises if there are any."""
    rejects.write.partitionBy("check").parquet(path)
    stored = rejects.sparkSession.read.schema(rejects.schema).parquet(path).select(*rejects.columns)
    if strict and not stored.isEmpty():
        raise RejectedRecords(f"records that can't be read are listed in {path}")
    return stored
