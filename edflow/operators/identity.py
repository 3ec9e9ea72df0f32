"""Stay identity: anchor each logged visit, match it to the registry, pick its unit and site.

Shuffle plan.  Everything keyed by visit is small next to the log: one anchor
per visit, one match row per (visit, registry row), one pick per corrected
key.  These are joined to each other first; the log itself is joined once, on
``visit_key``, to the per-visit table built by :func:`visit_sites`.  Neither
the registry nor the match table is hinted for a broadcast, since both grow with
the log; Spark decides from measured sizes.

Most functions take ``by``, further columns that every key includes: jobs that build several months at once name the
month there, so that each month is matched and merged on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edflow.config import CODES
from edflow.functions.text import before_first, pad9, strip_whitespace
from edflow.functions.times import parse_compact, parse_day_month_year, truncate
from edflow.operators.normalize import visit_index

STRATEGIES = ("first", "last", "SAU", "PSY")
PREFERRED_UNIT_TYPES = ("SAU", "UHCD", "PSY", "UGA")


def first_by_record(value: str, *, where=None):
    """Value of the lowest-record_id row (ties: smallest value), as a partial-aggregable min."""
    pair = F.struct(F.col("record_id"), F.col(value).alias("v"))
    if where is not None:
        pair = F.when(where, pair)
    return F.min(pair)["v"]


def arrival_anchor(events: DataFrame, codes=CODES) -> DataFrame:
    """First recorded arrival text of each (patient_id, visit_key), read to the minute.

    ``arrival_text`` is the detail of the lowest-record_id arrival row; a later
    correction does not replace it.  ``arrival_minute`` reads it strictly as
    ``yyyyMMddHHmmss`` truncated to the minute, null when it doesn't fit.
    """
    rows = events.where((F.col("code") == codes.arrival) & F.col("visit_key").isNotNull())
    anchors = rows.groupBy("patient_id", "visit_key").agg(first_by_record("detail").alias("arrival_text"))
    return anchors.withColumn("arrival_minute", truncate(parse_compact("arrival_text"), "minute"))


def visit_anchors(parts: DataFrame, by=()) -> DataFrame:
    """:func:`arrival_anchor` from the table of :func:`edflow.operators.stays.visit_parts`."""
    anchors = parts.where("arrival is not null").groupBy("visit_key", *by).agg(F.min("arrival")["v"].alias("arrival_text"))
    minute = truncate(parse_compact("arrival_text"), "minute").alias("arrival_minute")
    return anchors.select(before_first("visit_key", "-").alias("patient_id"), "visit_key", "arrival_text", minute, *by)


def _registry_side(registry: DataFrame, minute, by=()) -> DataFrame:
    key = strip_whitespace("visit_key")
    return registry.select(
        *[F.col(c).alias(f"r_{c}") for c in by],
        pad9(strip_whitespace("patient_id")).alias("r_patient"),
        minute.alias("r_minute"),
        key.alias("registry_key"),
        F.col("stay_id"),
        before_first(key, "-").alias("registry_prefix"),
        visit_index(key).alias("registry_index"),
    )


def match_stays(anchors: DataFrame, registry: DataFrame, by=()) -> DataFrame:
    """Left-join each visit's anchor to every registry row of the same padded patient and minute.

    Unmatched visits stay once with null registry columns; repeated registry
    rows fan out.  ``corrected_key`` is the registry key, or the logged key
    where there is none, be the visit unmatched or its registry row without a
    key; ``key_differs`` compares the two, null without a registry key.
    """
    key = strip_whitespace("visit_key")
    log_side = anchors.select(
        pad9(strip_whitespace("patient_id")).alias("patient_id"),
        key.alias("visit_key"),
        before_first(key, "-").alias("key_prefix"),
        visit_index(key).alias("visit_index"),
        "arrival_minute",
        *by,
    )
    minute = parse_day_month_year(F.concat(F.col("arrival_date"), F.lit(" "), F.col("arrival_time")), padded=True)
    reg = _registry_side(registry, minute, by)
    same = (log_side["patient_id"] == reg["r_patient"]) & (log_side["arrival_minute"] == reg["r_minute"])
    for c in by:
        same &= log_side[c] == reg[f"r_{c}"]
    joined = log_side.join(reg, same, "left")
    return joined.select(
        "patient_id",
        "visit_key",
        "key_prefix",
        "visit_index",
        "arrival_minute",
        "registry_key",
        "stay_id",
        "registry_prefix",
        "registry_index",
        F.coalesce("registry_key", "visit_key").alias("corrected_key"),
        (F.col("visit_key") != F.col("registry_key")).alias("key_differs"),
        *by,
    )


def visit_links(matches: DataFrame, by=()) -> DataFrame:
    """Per logged visit key, its matched stays: (visit_key, stay_id, corrected_key, key_differs)."""
    return matches.where(F.col("stay_id").isNotNull()).select(
        "visit_key", "stay_id", "corrected_key", "key_differs", *by
    )


def attach_stay_id(events: DataFrame, matches: DataFrame, keep_unmatched: bool = False) -> DataFrame:
    """Every log row of a matched visit with its stay id, corrected key and key flag.

    A visit matched twice repeats its rows.  Rows of unmatched visits are dropped; with ``keep_unmatched`` they stay,
    without a stay id and with the logged key as corrected key, as do rows that name no visit.
    """
    links = visit_links(matches).withColumnRenamed("visit_key", "_vk")
    cols = [c for c in events.columns if c != "month"]
    key = strip_whitespace(F.col("visit_key"))
    joined = events.select(*cols).join(links, key == F.col("_vk"), "left" if keep_unmatched else "inner")
    return joined.withColumn("corrected_key", F.coalesce("corrected_key", key) if keep_unmatched else F.col("corrected_key")).drop("_vk")


def unit_candidates(parts: DataFrame, matches: DataFrame, units: DataFrame, by=()) -> DataFrame:
    """Distinct (corrected_key, unit) of matched visits, with first and last record and dimension attributes.

    ``parts`` is the table of :func:`edflow.operators.stays.visit_parts`, so nothing here has the size of the log.
    """
    unit_rows = parts.where("first_seen is not null").select(
        strip_whitespace("visit_key").alias("visit_key"), "unit", "first_seen", "last_seen", *by
    )
    links = visit_links(matches, by).select("visit_key", "corrected_key", *by)
    seen = (
        unit_rows.join(links, ["visit_key", *by], "inner")
        .where(F.col("corrected_key").isNotNull())
        .groupBy("corrected_key", "unit", *by)
        .agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    )
    dim = units.select("unit", "site", "unit_type")
    return seen.join(dim, "unit", "left")


def _choice(order):
    """Min over a struct of ordering keys, carrying the chosen unit, site and type."""
    tie = [
        F.col("unit").isNull(), F.col("unit"), F.col("site").isNull(), F.col("site"),
        F.col("unit_type").isNull(), F.col("unit_type"),
    ]
    return F.min(F.struct(*order, *tie, F.struct("unit", "site", "unit_type").alias("pick")))["pick"]


def pick_unit(candidates: DataFrame, strategies=STRATEGIES, by=()) -> DataFrame:
    """One unit (hence one site) per corrected key under each strategy.

    ``first``: earliest first record; ``last``: latest last record; a unit type
    (``SAU``, ``UHCD``, ``PSY``, ``UGA``): that type first, then earliest first
    record.  Ties go to the smaller unit, then the smaller site, nulls last.
    Computed as one partial-aggregated group-by, not a window over all rows.
    """
    exprs = {}
    for s in strategies:
        if s == "first":
            exprs[s] = _choice([F.col("first_seen")])
        elif s == "last":
            exprs[s] = _choice([-F.col("last_seen")])
        elif s in PREFERRED_UNIT_TYPES:
            exprs[s] = _choice([~F.coalesce(F.col("unit_type") == s, F.lit(False)), F.col("first_seen")])
        else:
            raise ValueError(f"unknown unit strategy {s!r}; use first, last or one of {PREFERRED_UNIT_TYPES}")
    picked = candidates.groupBy("corrected_key", *by).agg(*[e.alias(f"_{s}") for s, e in exprs.items()])
    rows = F.explode(
        F.array(*[F.struct(F.lit(s).alias("strategy"), F.col(f"_{s}").alias("p")) for s in exprs])
    )
    return picked.select("corrected_key", *by, rows.alias("r")).select(
        "corrected_key",
        F.col("r.strategy").alias("strategy"),
        F.col("r.p.unit").alias("unit"),
        F.col("r.p.site").alias("site"),
        F.col("r.p.unit_type").alias("unit_type"),
        *by,
    )


def visit_sites(matches: DataFrame, units: DataFrame, by=()) -> DataFrame:
    """Per logged visit key: stay id, corrected key, key flag, and unit, site and type of each row of ``units``.

    ``units`` has the chosen unit of each corrected key, or several, which then repeat the visit.
    """
    chosen = units.select("corrected_key", "unit", "site", "unit_type", *by)
    return visit_links(matches, by).join(chosen, ["corrected_key", *by], "left").select(
        "visit_key", "stay_id", "corrected_key", "key_differs", "unit", "site", "unit_type", *by
    )


def attach_units(events: DataFrame, sites: DataFrame) -> DataFrame:
    """Every log row of a matched visit with its stay and its visit's unit and site.

    One output row per (log row, matched stay); visits without a unit row keep
    null unit, site and type.
    """
    cols = [c for c in events.columns if c != "month"]
    s = sites.withColumnRenamed("visit_key", "_vk")
    joined = events.select(*cols).join(s, strip_whitespace(F.col("visit_key")) == F.col("_vk"), "inner")
    return joined.drop("_vk")
