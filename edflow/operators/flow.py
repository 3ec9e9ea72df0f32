"""How patients move: units passed through, returns after discharge, and milestones typed in late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edflow.config import CODES, ZONE, EventCodes
from edflow.functions.text import pad9, strip_whitespace
from edflow.functions.times import elapsed_minutes, event_time, month_key, seconds_between, to_utc


def unit_transfer_paths(rows: DataFrame, units: DataFrame, codes: EventCodes = CODES) -> DataFrame:
    """Care units of each stay in order, number of moves, and when it first went from emergency to short stay.

    ``rows`` are log rows with their ``stay_id``.  Successive rows naming one unit are a single passage.
    """
    seen = rows.where(F.col("code") == codes.unit).select("stay_id", "logged_at", "record_id", F.col("detail").alias("unit"))
    kinds = units.groupBy("unit").agg(*[F.max(F.coalesce(F.col("unit_type") == t, F.lit(False))).alias(t) for t in ("SAU", "UHCD")])
    order = Window.partitionBy("stay_id").orderBy("logged_at", "record_id", "unit")
    first = (F.row_number().over(order) == 1) | ~F.col("unit").eqNullSafe(F.lag("unit").over(order))
    passages = seen.withColumn("first", first).where("first").join(kinds, "unit", "left")
    moved = F.coalesce(F.col("UHCD") & F.lag("SAU").over(order), F.lit(False))
    marked = passages.withColumn("short_stay_at", F.when(moved, F.col("logged_at")))
    steps = F.array_sort(F.collect_list(F.struct("logged_at", "record_id", "unit")))
    return marked.groupBy("stay_id").agg(
        F.transform(steps, lambda s: s["unit"]).alias("units"), (F.count("*") - 1).alias("n_moves"), F.min("short_stay_at").alias("short_stay_at")
    )


def return_visits(stays: DataFrame, matches: DataFrame, hours: int = 72, zone: str = ZONE) -> DataFrame:
    """Discharges without admission per site and month, and how many came back to any site within ``hours``.

    A patient's arrivals are joined to discharges by patient and by period of ``hours`` length, the discharge's or the
    next, so a patient with very many stays isn't compared with all of them.
    """
    patients = matches.where("stay_id is not null and patient_id is not null").select("stay_id", pad9(strip_whitespace("patient_id")).alias("patient")).distinct()
    period = lambda at: F.floor(seconds_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), at) / (3600 * hours))
    gone = stays.where(F.col("left_at").isNotNull() & ~F.col("is_admitted")).select("site", "stay_id", "left_at", to_utc("left_at", zone).alias("left_utc"))
    back = stays.where("arrived_at is not null").select(F.col("stay_id").alias("next_stay"), to_utc("arrived_at", zone).alias("back_utc"))
    back = back.join(patients.withColumnRenamed("stay_id", "next_stay"), "next_stay").withColumn("period", period(F.col("back_utc")))
    waiting = gone.join(patients, "stay_id").withColumn("period", F.explode(F.array(period(F.col("left_utc")), period(F.col("left_utc")) + 1)))
    wait = seconds_between(F.col("left_utc"), F.col("back_utc"))
    returned = waiting.join(back, ["patient", "period"]).where((F.col("stay_id") != F.col("next_stay")) & wait.between(0, 3600 * hours))
    returned = returned.select("stay_id", "left_at").distinct().withColumn("returned", F.lit(1))
    found = gone.join(returned, ["stay_id", "left_at"], "left").groupBy("site", month_key("left_at").alias("month"))
    counts = found.agg(F.count("*").alias("n_discharged"), F.count("returned").alias("n_returned"))
    return counts.withColumn("return_rate", F.col("n_returned") / F.col("n_discharged"))


def late_entry_report(events: DataFrame, late_after: int = 60, codes: EventCodes = CODES) -> DataFrame:
    """Milestone times typed in more than ``late_after`` minutes after the event, per user and day of entry."""
    typed = events.where(F.col("code").isin(*codes.milestones().values())).select("user_id", F.to_date("logged_at").alias("day"), event_time("detail").alias("event_at"), "logged_at")
    delayed = typed.where("event_at is not null").withColumn("delay", elapsed_minutes("event_at", "logged_at"))
    late = F.when(F.col("delay") > late_after, F.col("delay"))
    report = delayed.groupBy("user_id", "day").agg(
        F.count("*").alias("n_entries"), F.count(late).alias("n_late"), F.median(late).alias("median_delay"), F.max(late).alias("max_delay")
    )
    return report.where("n_late > 0").select("user_id", "day", "n_entries", "n_late", (F.col("n_late") / F.col("n_entries")).alias("share_late"), "median_delay", "max_delay")
