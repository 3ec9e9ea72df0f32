"""Hourly presence and room measures: census, capacity, crowding, room intervals, occupancy.

Census.  A stay becomes one row per elapsed hour (``sequence`` + ``explode``), at
most 73, counted per (site, date, hour) with a partial aggregation right after
the explode, so exploded rows never cross the network.  Ticks step in elapsed
UTC time from the exact start and are reported at their wall-clock date and
hour, so the repeated autumn hour can count a stay twice.

Room occupancy.  Intervals have no cap, and a mistyped exit may lie thousands of
years ahead, so they are not expanded.  The intervals of a room are united, then
a sweep over their starts and ends counts the rooms in use; only its result is
written out hour by hour.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edflow.config import CENSUS_CAP_HOURS, CODES, TREATMENT_CATEGORIES, ZONE, EventCodes, PeriodQuery
from edflow.functions.times import from_utc, seconds_between, to_utc
from edflow.operators.kpis import filter_sites, filter_window


def _ticks(start_utc: Column, end_utc: Column) -> Column:
    """Hour offsets 0..k with start + k hours not after end (end >= start)."""
    return F.sequence(F.lit(0), F.floor(seconds_between(start_utc, end_utc) / 3600).cast("int"))


def _count_ticks(df: DataFrame, start_utc: str, out: str, zone: str) -> DataFrame:
    exploded = df.select("site", F.col(start_utc), F.explode("_offsets").alias("_k"))
    tick = from_utc(F.col(start_utc) + F.make_dt_interval(F.lit(0), F.col("_k")), zone)
    keyed = exploded.select("site", tick.alias("_tick")).select("site", F.to_date("_tick").alias("date"), F.hour("_tick").alias("hour"))
    return keyed.groupBy("site", "date", "hour").agg(F.count(F.lit(1)).alias(out))


def hourly_census(
    stays: DataFrame,
    as_of: datetime,
    query: PeriodQuery | None = None,
    cap_hours: int = CENSUS_CAP_HOURS,
    keep_open: bool = True,
    open_end: str = "as_of",
    zone: str = ZONE,
) -> DataFrame:
    """Patients present per (site, date, hour), counting hourly ticks from each arrival.

    The end is the exit, or ``as_of`` for open stays (or the query end with
    ``open_end="query_end"`` when the query has one); open stays are dropped
    when ``keep_open`` is false.  The end is raised to the arrival and lowered
    to arrival + ``cap_hours``.
    """
    df = stays.where(F.col("arrived_at").isNotNull())
    if query is not None:
        df = filter_window(filter_sites(df, query.sites), query.start, query.end)
    if not keep_open:
        df = df.where(F.col("left_at").isNotNull())
    open_at = as_of
    if open_end == "query_end" and query is not None and query.end is not None:
        open_at = query.end
    start = to_utc("arrived_at", zone)
    end = to_utc(F.coalesce(F.col("left_at"), F.lit(open_at).cast("timestamp_ntz")), zone)
    capped = F.least(F.greatest(end, start), start + F.make_dt_interval(F.lit(0), F.lit(cap_hours)))
    spans = df.select("site", start.alias("_s"), _ticks(start, capped).alias("_offsets"))
    return _count_ticks(spans, "_s", "n_patients", zone)


def _hour_of(text: Column) -> Column:
    return F.when(text.rlike("^([01]?[0-9]|2[0-3]):"), F.substring_index(text, ":", 1).cast("int"))


def hourly_capacity(boxes: DataFrame, categories=TREATMENT_CATEGORIES, by_category: bool = False) -> DataFrame:
    """Distinct treatment rooms open per (site, hour of day), or per category too, from cleaned room rows.

    A row covers its opening hour to its closing hour inclusive, minutes
    ignored; a closing hour before the opening hour (overnight) covers none,
    and a null time, or one without an hour of the day before a colon, gives no hours.
    """
    rows = boxes.where(F.col("category").isin(*categories)).select(
        "site", "box", "category", _hour_of(F.col("opens")).alias("_o"), _hour_of(F.col("closes")).alias("_c")
    ).where(F.col("_o").isNotNull() & F.col("_c").isNotNull() & (F.col("_c") >= F.col("_o")))
    hours = rows.select("site", "box", "category", F.explode(F.sequence("_o", "_c")).alias("hour"))
    return hours.groupBy("site", "hour", *(["category"] if by_category else [])).agg(F.count_distinct("box").alias("capacity"))


def _with_capacity(hourly: DataFrame, capacity: DataFrame) -> DataFrame:
    cap = capacity.select(F.col("site").alias("_cs"), F.col("hour").alias("_ch"), "capacity")
    joined = hourly.join(cap, (hourly["site"] == cap["_cs"]) & (hourly["hour"] == cap["_ch"]), "left")
    return joined.drop("_cs", "_ch").withColumn("capacity", F.coalesce(F.col("capacity"), F.lit(0)).cast("bigint"))


def crowding(census: DataFrame, capacity: DataFrame) -> DataFrame:
    """Patients present divided by open rooms per (site, date, hour); 0.0 when no room is open."""
    j = _with_capacity(census, capacity)
    ratio = F.when(F.col("capacity") == 0, F.lit(0.0)).otherwise(F.col("n_patients") / F.col("capacity"))
    return j.select("site", "date", "hour", "n_patients", "capacity", ratio.alias("crowding"))


def occupancy_rate(occupied: DataFrame, capacity: DataFrame) -> DataFrame:
    """Occupied rooms divided by open rooms per (site, date, hour); 0.0 without capacity, not capped."""
    j = _with_capacity(occupied, capacity)
    ratio = F.when(F.col("capacity") == 0, F.lit(0.0)).otherwise(F.col("occupied_boxes") / F.col("capacity"))
    return j.select("site", "date", "hour", "occupied_boxes", "capacity", ratio.alias("occupancy_rate"))


def last_location(latest: DataFrame, boxes: DataFrame) -> DataFrame:
    """Latest room of each stay with its category (one row per category; null when unmapped).

    ``latest`` holds per (site, stay_id) the ``last_location`` attribute of
    :func:`edflow.operators.stays.stay_attributes`.
    """
    rooms = latest.where(F.col("last_location").isNotNull()).select(
        "site", "stay_id",
        F.col("last_location.at").alias("located_at"),
        F.col("last_location.v").alias("box"),
    )
    cats = (
        boxes.select(F.col("site").alias("_bs"), F.col("box").alias("_bb"), "category").distinct()
    )
    j = rooms.join(cats, (rooms["site"] == cats["_bs"]) & (rooms["box"] == cats["_bb"]), "left")
    return j.select("site", "stay_id", "located_at", "box", "category")


def location_intervals(
    moves: DataFrame, boxes: DataFrame, stays: DataFrame, categories=TREATMENT_CATEGORIES, codes: EventCodes = CODES
) -> DataFrame:
    """Intervals in treatment rooms: each kept move ends at the stay's next kept move, else at its exit.

    ``moves`` are enriched log rows (site, stay_id, record_id, code, detail,
    logged_at).  A move is kept when (detail, site) names a room of the chosen
    categories; moves to other rooms do not end an interval.  Intervals with no
    end, or ending before they start, are dropped.
    """
    rooms = (
        boxes.where(F.col("category").isin(*categories)).select(
            F.col("site").alias("_bs"), F.col("box").alias("_bb"), "category"
        )
    )
    loc = moves.where(F.col("code") == codes.location).select("site", "stay_id", "record_id", "detail", "logged_at")
    kept = loc.join(rooms, (loc["detail"] == rooms["_bb"]) & (loc["site"] == rooms["_bs"]), "inner").select(
        "site", "stay_id", "record_id", F.col("detail").alias("box"), "category", F.col("logged_at").alias("started_at")
    )
    order = Window.partitionBy("stay_id").orderBy("started_at", "record_id", "site")
    nxt = kept.withColumn("_next", F.lead("started_at").over(order))
    exits = stays.select(F.col("site").alias("_xs"), F.col("stay_id").alias("_xi"), "left_at")
    j = nxt.join(exits, (nxt["site"].eqNullSafe(exits["_xs"])) & (nxt["stay_id"] == exits["_xi"]), "left")
    ended = j.withColumn("ended_at", F.coalesce(F.col("_next"), F.col("left_at")))
    return ended.where(F.col("ended_at").isNotNull() & (F.col("ended_at") >= F.col("started_at"))).select(
        "site", "stay_id", "record_id", "box", "category", "started_at", "ended_at"
    )


# Wall-clock hours are numbered from this one on.
FIRST_HOUR = datetime(1970, 1, 1)
# Hours written out by one explode.
STRETCH = 1000


def _hour_number(local: Column) -> Column:
    return F.floor(seconds_between(F.lit(FIRST_HOUR).cast("timestamp_ntz"), local) / 3600)


def hourly_occupancy(intervals: DataFrame, query: PeriodQuery | None = None, zone: str = ZONE) -> DataFrame:
    """Distinct rooms occupied per (site, date, hour), ticking hourly over each interval (no cap).

    Before each shuffle a room has at most one row for each hour in which an interval starts, and a site one for each
    hour in which a count changes, however many stays there are.
    """
    df = intervals
    if query is not None:
        df = filter_window(filter_sites(df, query.sites), query.start, query.end, anchor="started_at")
    start, end = to_utc("started_at", zone), to_utc("ended_at", zone)
    last_tick = start + F.make_dt_interval(F.lit(0), F.floor(seconds_between(start, end) / 3600).cast("int"))
    spans = df.where(end >= start).select(
        "site", "box", _hour_number(from_utc(start, zone)).alias("first"), _hour_number(from_utc(last_tick, zone)).alias("last")
    )
    spans = spans.groupBy("site", "box", "first").agg(F.max("last").alias("last"))
    before = Window.partitionBy("site", "box").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    # What earlier intervals of the room cover is cut off.
    apart = spans.withColumn("first", F.greatest("first", F.max("last").over(before) + 1)).where("first <= last")

    steps = F.array(F.struct(F.col("first").alias("at"), F.lit(1).alias("step")), F.struct((F.col("last") + 1).alias("at"), F.lit(-1).alias("step")))
    steps = apart.select("site", F.inline(steps)).groupBy("site", "at").agg(F.sum("step").alias("step"))
    order = Window.partitionBy("site").orderBy("at")
    levels = steps.select("site", "at", F.sum("step").over(order).alias("occupied_boxes"), (F.lead("at").over(order) - 1).alias("to"))
    stretches = levels.where("occupied_boxes > 0").withColumn("at", F.explode(F.sequence("at", "to", F.lit(STRETCH).cast("long"))))
    hours = stretches.select("site", "occupied_boxes", F.explode(F.sequence("at", F.least("to", F.col("at") + (STRETCH - 1)))).alias("at"))
    local = F.lit(FIRST_HOUR).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.col("at").cast("int"))
    # The hour that the spring clock change skips has no ticks.
    exists = hours.withColumn("local", local).where(from_utc(to_utc("local", zone), zone) == F.col("local"))
    return exists.select("site", F.to_date("local").alias("date"), F.hour("local").alias("hour"), "occupied_boxes")
