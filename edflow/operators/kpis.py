"""Period measures over the stay table: arrivals, delay statistics, completeness, waits, admissions.

Every measure first keeps the query's sites and time window (on arrival),
then buckets arrival into the query period.  A null site, or a null period,
forms its own group.  Results are unordered; sort on the group keys to report.

Exact quartiles.  The nearest-rank quartile (value at 0-based index
``floor((n - 1) q + 0.5)``) has no built-in aggregate.  It is computed from
per-value counts: rows are first reduced to (group, value, count) with a
partial aggregation, then a running sum over the distinct values of a group
locates the index.  Memory per group is bounded by its distinct values
(whole minutes), never by its rows, so a hot site or period cannot overflow
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edflow.config import PHYSICIAN_TARGET_MINUTES, TRIAGE_TARGET_MINUTES, PeriodQuery
from edflow.functions.times import truncate
from edflow.operators.stays import DELAYS

DAY = PeriodQuery(period="day")
HOUR = PeriodQuery(period="hour")


def filter_sites(df: DataFrame, sites, site_col: str = "site") -> DataFrame:
    """Keep listed sites; ``None`` keeps every site (null included), an empty list none."""
    if sites is None:
        return df
    sites = list(sites)
    if not sites:
        return df.where(F.lit(False))
    return df.where(F.col(site_col).isin(*sites))


def filter_window(df: DataFrame, start=None, end=None, anchor: str = "arrived_at") -> DataFrame:
    """Keep ``start <= anchor < end``; a missing bound does not filter."""
    if start is not None:
        df = df.where(F.col(anchor) >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        df = df.where(F.col(anchor) < F.lit(end).cast("timestamp_ntz"))
    return df


def with_period(df: DataFrame, query: PeriodQuery, anchor: str = "arrived_at", out: str = "period") -> DataFrame:
    """Apply the query's site and window filters, then add the period bucket of ``anchor``."""
    kept = filter_window(filter_sites(df, query.sites), query.start, query.end, anchor)
    return kept.withColumn(out, truncate(anchor, query.period))


def _share(flag: Column, of: Column) -> Column:
    """Fraction of non-null ``of`` values for which ``flag`` holds; null without values."""
    return F.try_divide(F.count_if(flag), F.count(of)).cast("double")


def nearest_rank_quantiles(
    df: DataFrame, keys, metrics, quantiles=(0.25, 0.75), names=("q25", "q75")
) -> DataFrame:
    """Exact nearest-rank quantiles of several columns per group, from per-value counts.

    Returns one row per group having a non-null value of any metric, with
    ``<metric>_<name>`` columns (double).  Groups compare nulls as equal.
    """
    keys = list(keys)
    long = df.select(
        *keys,
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("v")) for m in metrics]))
        .alias("_m"),
    ).select(*keys, "_m.metric", "_m.v").where(F.col("v").isNotNull())
    counts = long.groupBy(*keys, "metric", "v").agg(F.count(F.lit(1)).alias("c"))
    group = Window.partitionBy(*keys, "metric")
    running = group.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select(
        *keys, "metric", "v",
        (F.sum("c").over(running) - F.col("c")).alias("lo"),
        F.sum("c").over(running).alias("hi"),
        F.sum("c").over(group).alias("n"),
    )
    picks = []
    for q, name in zip(quantiles, names):
        idx = F.floor((F.col("n") - 1) * F.lit(q) + F.lit(0.5))
        hit = (F.col("lo") <= idx) & (idx < F.col("hi"))
        for m in metrics:
            picks.append(F.max(F.when(hit & (F.col("metric") == m), F.col("v"))).cast("double").alias(f"{m}_{name}"))
    return ranked.groupBy(*keys).agg(*picks)


def _null_safe_join(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    cond = None
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])


def delay_stats(stays: DataFrame, query: PeriodQuery = HOUR, delays=DELAYS, prefix_n: bool = True) -> DataFrame:
    """Per (site, period): for each delay, n, mean, sample std, median, q25, q75; plus target shares.

    Statistics are over non-null values; all are null when a delay has none.
    ``share_triage_lt15`` and ``share_physician_lt60`` are fractions of the
    non-null triage and physician delays under target, null without values.
    """
    keys = ["site", "period"]
    kept = with_period(stays, query).where(F.col("arrived_at").isNotNull())
    aggs = []
    for d in delays:
        aggs += [
            F.count(d).alias(f"{d}_n"),
            F.avg(d).alias(f"{d}_mean"),
            F.stddev_samp(d).alias(f"{d}_std"),
            F.median(d).cast("double").alias(f"{d}_median"),
        ]
    if "d_triage" in delays:
        aggs.append(_share(F.col("d_triage") < TRIAGE_TARGET_MINUTES, F.col("d_triage")).alias("share_triage_lt15"))
    if "d_physician" in delays:
        aggs.append(
            _share(F.col("d_physician") < PHYSICIAN_TARGET_MINUTES, F.col("d_physician")).alias("share_physician_lt60")
        )
    base = kept.groupBy(*keys).agg(*aggs)
    quart = nearest_rank_quantiles(kept, keys, delays)
    joined = _null_safe_join(base, quart, keys)
    cols = []
    for d in delays:
        cols += [f"{d}_n", f"{d}_mean", f"{d}_std", f"{d}_median", f"{d}_q25", f"{d}_q75"]
    cols += [c for c in ("share_triage_lt15", "share_physician_lt60") if c in joined.columns]
    return joined.select(*keys, *cols)


def triage_wait(stays: DataFrame, query: PeriodQuery = DAY) -> DataFrame:
    """Triage-wait statistics per (site, period): n, mean, std, median, q25, q75 and share under 15 min.

    Stays with a null arrival form the null-period group.
    """
    keys = ["site", "period"]
    kept = with_period(stays, query)
    d = F.col("d_triage")
    base = kept.groupBy(*keys).agg(
        F.count(d).alias("n"),
        F.avg(d).alias("mean"),
        F.stddev_samp(d).alias("std"),
        F.median(d).cast("double").alias("median"),
        _share(d < TRIAGE_TARGET_MINUTES, d).alias("share_lt15"),
    )
    quart = nearest_rank_quantiles(kept, keys, ["d_triage"])
    joined = _null_safe_join(base, quart, keys)
    return joined.select(
        *keys, "n", "mean", "std", "median",
        F.col("d_triage_q25").alias("q25"), F.col("d_triage_q75").alias("q75"), "share_lt15",
    )


def completeness(stays: DataFrame, query: PeriodQuery = DAY) -> DataFrame:
    """Among finished stays (an exit row exists): shares lacking a diagnosis and a severity class."""
    kept = with_period(stays.where(F.col("is_finished") & F.col("arrived_at").isNotNull()), query)
    n = F.count(F.lit(1))
    return kept.groupBy("site", "period").agg(
        (F.lit(1.0) - F.count_if(F.col("has_diagnosis")) / n).alias("share_no_diagnosis"),
        (F.lit(1.0) - F.count_if(F.col("has_severity")) / n).alias("share_no_severity"),
    )


def arrivals_by_period(stays: DataFrame, query: PeriodQuery = HOUR, require_arrival: bool = True) -> DataFrame:
    """Distinct stays arriving per (site, period)."""
    kept = stays.where(F.col("arrived_at").isNotNull()) if require_arrival else stays
    return with_period(kept, query).groupBy("site", "period").agg(
        F.count_distinct("stay_id").alias("n_arrivals")
    )


def arrivals_by_hour(stays: DataFrame, query: PeriodQuery = DAY) -> DataFrame:
    """Distinct stays arriving per (site, hour of day), pooled over dates; null arrival is the null hour."""
    kept = filter_window(filter_sites(stays, query.sites), query.start, query.end)
    return kept.groupBy("site", F.hour("arrived_at").alias("hour")).agg(
        F.count_distinct("stay_id").alias("n_arrivals")
    )


def level_distribution(levels: DataFrame, text_col: str, out: str, query: PeriodQuery = DAY) -> DataFrame:
    """Stays per (site, period, level), the level being the first digit run of ``text_col``."""
    kept = with_period(levels, query).withColumn(out, F.regexp_substr(F.col(text_col), F.lit("[0-9]+")).try_cast("bigint"))
    return kept.groupBy("site", "period", out).agg(F.count(F.lit(1)).alias("n"))


def waiting_counts(stays: DataFrame, query: PeriodQuery = DAY, only_open: bool = True) -> DataFrame:
    """Open stays (no readable exit time) per (site, period), and how many wait for triage or a physician."""
    kept = stays.where(F.col("left_at").isNull()) if only_open else stays
    return with_period(kept, query).groupBy("site", "period").agg(
        F.count(F.lit(1)).alias("n_open"),
        F.count_if(F.col("triaged_at").isNull()).alias("n_waiting_triage"),
        F.count_if(F.col("physician_at").isNull()).alias("n_waiting_physician"),
    )


def admission_rate(stays: DataFrame, query: PeriodQuery = DAY, only_discharged: bool = True) -> DataFrame:
    """Admitted share of discharged stays with a known disposition; null, never NaN, when none is known."""
    kept = stays.where(F.col("left_at").isNotNull()) if only_discharged else stays
    return with_period(kept, query).groupBy("site", "period").agg(
        F.count("is_admitted").alias("n_known"),
        F.count_if(F.col("is_admitted")).alias("n_admitted"),
        F.try_divide(F.count_if(F.col("is_admitted")), F.count("is_admitted")).cast("double").alias("admission_rate"),
    )


def daily_overview(stays: DataFrame, query: PeriodQuery = DAY) -> DataFrame:
    """One row per (site, day): arrivals, open stays, admission rate, coding gap and median triage wait."""
    kept = with_period(stays.where(F.col("arrived_at").isNotNull()), query)
    discharged = F.col("left_at").isNotNull()
    finished = F.col("is_finished")
    return kept.groupBy("site", "period").agg(
        F.count_distinct("stay_id").alias("n_arrivals"),
        F.count_if(F.col("left_at").isNull()).alias("n_open"),
        F.try_divide(
            F.count_if(discharged & F.col("is_admitted")), F.count(F.when(discharged, F.col("is_admitted")))
        ).cast("double").alias("admission_rate"),
        F.when(
            F.count_if(finished) > 0,
            F.lit(1.0) - F.count_if(finished & F.col("has_diagnosis")) / F.count_if(finished),
        ).alias("share_no_diagnosis"),
        F.median("d_triage").cast("double").alias("median_triage"),
    )


# Length-of-stay bands, in minutes from arrival to exit: (label, upper bound exclusive).
STAY_LENGTH_BANDS = (("under_4h", 240), ("4h_to_8h", 480), ("8h_to_24h", 1440), ("24h_and_more", None))


def stay_length_bands(stays: DataFrame, query: PeriodQuery = DAY, bands=STAY_LENGTH_BANDS) -> DataFrame:
    """Discharged stays per (site, period, length band), with the band's share of the group's discharged stays.

    The length is ``d_exit`` (elapsed minutes from arrival to exit); stays
    without both times are left out.  A negative length (exit logged before
    arrival) falls in the first band, as the delay is kept as recorded.
    """
    kept = with_period(stays.where(F.col("d_exit").isNotNull()), query)
    band = None
    for label, upper in bands:
        cond = F.col("d_exit") < upper if upper is not None else F.lit(True)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    counted = kept.withColumn("band", band).groupBy("site", "period", "band").agg(F.count(F.lit(1)).alias("n_stays"))
    total = Window.partitionBy("site", "period")
    return counted.withColumn("share", (F.col("n_stays") / F.sum("n_stays").over(total)).cast("double"))
