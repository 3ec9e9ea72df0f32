"""Delays per day, week and month from a stored summary of their values.

Quartiles of days can't be combined into those of a month, but counts of values can be added up.  The summary holds how
often each delay, in minutes, occurred per site and day.  Loading a month of stays replaces what that month had added,
and reports are answered from the counts alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edflow.functions.times import truncate
from edflow.operators.stays import DELAYS
from edflow.plans import schemas
from edflow.plans.silver import month_of
from edflow.plans.warehouse import Warehouse
from edflow.sources.tables import read_partitioned, replace_partitions

GRAINS = ("day", "week", "month")
COUNTS = schemas._schema("site string, day timestamp_ntz, delay string, minutes bigint, n bigint, source_month string")


def delay_counts(stays: DataFrame) -> DataFrame:
    """How often each value of each delay occurs per source month, site and day of arrival."""
    values = F.array(*[F.struct(F.lit(d).alias("delay"), F.col(d).alias("minutes")) for d in DELAYS])
    long = stays.where("arrived_at is not null").select("source_month", "site", truncate("arrived_at", "day").alias("day"), F.inline(values))
    counts = long.where("minutes is not null").groupBy("site", "day", "delay", "minutes", "source_month").agg(F.count("*").alias("n"))
    return counts.select(*COUNTS.fieldNames())


def load_months(stays: DataFrame, wh: Warehouse, months) -> None:
    """Replace the share of source months ``months`` in the summary by that of ``stays``."""
    months = [month_of(m) for m in months]
    counts = delay_counts(stays.where(F.col("source_month").isin(months)))
    replace_partitions(counts, wh.mart("delay_counts"), "source_month", months, sort_by=["site", "day"])


def delay_rollup(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Count, mean, median and nearest-rank quartiles of each delay per site and day, week and month."""
    counts = read_partitioned(spark, wh.mart("delay_counts"), COUNTS)
    periods = F.array(*[F.struct(F.lit(g).alias("grain"), truncate("day", g).alias("period")) for g in GRAINS])
    keys = ["site", "grain", "period", "delay"]
    added = counts.select("site", "delay", "minutes", "n", F.inline(periods)).groupBy(*keys, "minutes").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*keys)
    up_to = F.sum("n").over(group.orderBy("minutes"))
    ranked = added.select(*keys, "minutes", "n", up_to.alias("end"), F.sum("n").over(group).alias("total"))

    def at_rank(rank):
        """Value at a rank counted from 0."""
        return F.max(F.when((F.col("end") - F.col("n") <= rank) & (rank < F.col("end")), F.col("minutes"))).cast("double")

    last = F.col("total") - 1
    median = (at_rank(F.floor(last / 2)) + at_rank(F.ceil(last / 2))) / 2
    quartiles = {name: at_rank(F.floor(last * q + 0.5)) for name, q in (("q25", 0.25), ("q75", 0.75))}
    return ranked.groupBy(*keys).agg(
        F.sum("n").alias("n"), (F.sum(F.col("minutes") * F.col("n")) / F.sum("n")).alias("mean"), median.alias("median"),
        *[v.alias(name) for name, v in quartiles.items()],
    )
