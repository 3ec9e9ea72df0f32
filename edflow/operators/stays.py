"""One row per (site, stay): milestones, coding flags, disposition and waiting delays.

Plan.  Every stay attribute is a min, max or "or" over the stay's log rows,
so one pass over the log reduces it to a small table of visits (partial
aggregation before the only large shuffle).  Anchors, units and attributes all
come from that table, joined to the per-visit site table and merged per
(site, stay_id).  The log is filtered to the codes an attribute reads before
anything is shuffled; free-text and lab rows never leave their scan tasks.  Merging per-visit partial results is exact: min,
max and "or" are associative and unaffected by a visit repeated under two
registry rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edflow.config import (
    ADMITTED_KEYWORDS,
    CODES,
    NOT_ADMITTED_KEYWORDS,
    PHYSICIAN_TARGET_MINUTES,
    TRIAGE_TARGET_MINUTES,
    ZONE,
    EventCodes,
)
from edflow.functions.text import strip_whitespace
from edflow.functions.times import elapsed_minutes, event_time

DELAYS = (
    "d_triage", "d_physician", "d_decision", "d_exit",
    "d_decision_exit", "d_decision_exit_admitted", "d_decision_exit_other",
)

STAY_COLUMNS = (
    "site", "stay_id", "arrived_at", "triaged_at", "physician_at", "nurse_at", "decided_at", "left_at",
    "is_finished", "has_diagnosis", "has_severity", "disposition_raw", "disposition", "is_admitted",
    *DELAYS, "triage_lt15", "physician_lt60",
)


def _first_row(where: Column, *order_and_value: Column) -> Column:
    return F.when(where, F.struct(*order_and_value))


def _flag(x: Column) -> Column:
    return F.coalesce(x, F.lit(False))


def _value(x: Column) -> Column:
    return x["v"]


def _same(x: Column) -> Column:
    return x


def attribute_specs(codes: EventCodes = CODES) -> dict:
    """Stay attributes: name -> (codes read, per-visit aggregate, per-stay merge, final value).

    The per-visit aggregate runs on log rows; the merge combines visit results
    of one (site, stay_id); the final expression reads the merged column.
    """
    code = F.col("code")
    specs = {}
    for name, c in codes.milestones().items():
        specs[name] = ((c,), F.min(F.when(code == c, F.col("event_at"))), F.min, _same)
    specs["is_finished"] = ((codes.exit,), F.bool_or(code == codes.exit), F.bool_or, _flag)
    specs["has_diagnosis"] = ((codes.diagnosis,), F.bool_or(code == codes.diagnosis), F.bool_or, _flag)
    specs["has_severity"] = ((codes.severity,), F.bool_or(code == codes.severity), F.bool_or, _flag)
    for name, cs in (
        ("disposition_raw", codes.disposition),
        ("age_text", (codes.age,)),
        ("triage_text", (codes.triage_level,)),
    ):
        first = _first_row(code.isin(*cs), F.col("record_id"), F.col("detail").alias("v"))
        specs[name] = (tuple(cs), F.min(first), F.min, _value)
    latest = _first_row(
        code == codes.location, F.col("logged_at"), F.col("record_id"), F.col("detail").alias("v"),
        F.col("logged_at").alias("at"),
    )
    specs["last_location"] = ((codes.location,), F.max(latest), F.max, _same)
    return specs


def codes_read(names, codes: EventCodes = CODES) -> set[str]:
    """Codes whose log rows the named attributes, the registry match and the choice of a unit read."""
    specs = attribute_specs(codes)
    return {codes.arrival, codes.unit}.union(*[specs[n][0] for n in names])


def visit_parts(events: DataFrame, names, codes: EventCodes = CODES, by=()) -> DataFrame:
    """All that the stay jobs need to know of the log, one row per visit and one more per unit of it.

    Columns: visit_key, unit, ``by``, arrival (first recorded arrival), first_seen and last_seen (records naming the
    unit), and the attributes ``names`` of :func:`attribute_specs`.  Every one is a minimum, a maximum or an "or", so
    repeated rows change nothing, and rows made from parts of a log merge into those of the whole (:func:`merged_parts`).
    """
    specs = attribute_specs(codes)
    code = F.col("code")
    milestones = list(codes.milestones().values())
    rows = events.where(code.isin(*sorted(codes_read(names, codes))) & F.col("visit_key").isNotNull()).select(
        "visit_key", "record_id", "code", "detail", "logged_at", *by,
        F.when(code.isin(*milestones), event_time("detail")).alias("event_at"),
    )
    of_unit = F.when(code == codes.unit, F.col("record_id"))
    return rows.groupBy("visit_key", F.when(code == codes.unit, F.col("detail")).alias("unit"), *by).agg(
        F.min(_first_row(code == codes.arrival, F.col("record_id"), F.col("detail").alias("v"))).alias("arrival"),
        F.min(of_unit).alias("first_seen"),
        F.max(of_unit).alias("last_seen"),
        *[specs[n][1].alias(n) for n in names],
    )


def merged_parts(parts: DataFrame, names, codes: EventCodes = CODES, by=()) -> DataFrame:
    """Merge tables of :func:`visit_parts`, put below each other, into one as if made from all their events."""
    merges = {"arrival": F.min, "first_seen": F.min, "last_seen": F.max} | {n: attribute_specs(codes)[n][2] for n in names}
    return parts.groupBy("visit_key", "unit", *by).agg(*[merge(F.col(n)).alias(n) for n, merge in merges.items()])


def stay_attributes(parts: DataFrame, sites: DataFrame, names, codes: EventCodes = CODES, by=()) -> DataFrame:
    """Per (site, stay_id) of the matched log, the named attributes of :func:`attribute_specs`.

    ``parts`` is a table of :func:`visit_parts`; ``sites`` is the per-visit table of
    :func:`edflow.operators.identity.visit_sites`.  Every (site, stay_id) of
    the matched log gets a row: each matched visit has an arrival row.
    """
    specs = attribute_specs(codes)
    per_visit = parts.select(strip_whitespace("visit_key").alias("visit_key"), *names, *by)
    links = sites.select("visit_key", "stay_id", "site", *by)
    merged = per_visit.join(links, ["visit_key", *by], "inner").groupBy("site", "stay_id", *by).agg(
        *[specs[n][2](F.col(n)).alias(n) for n in names]
    )
    return merged.select("site", "stay_id", *by, *[specs[n][3](F.col(n)).alias(n) for n in names])


def classify_disposition(text) -> Column:
    """Admitted (true), not admitted (false) or unknown (null) from a disposition text.

    Lower-cased text containing 'hos' is admitted; else 'dom', 'sans' or
    'transf' is not admitted; anything else, and null, is unknown.
    """
    low = F.lower(F.col(text) if isinstance(text, str) else text)
    admitted = None
    for k in ADMITTED_KEYWORDS:
        admitted = low.contains(k) if admitted is None else admitted | low.contains(k)
    not_admitted = None
    for k in NOT_ADMITTED_KEYWORDS:
        not_admitted = low.contains(k) if not_admitted is None else not_admitted | low.contains(k)
    return F.when(admitted, F.lit(True)).when(not_admitted, F.lit(False))


def add_delays(stays: DataFrame, zone: str = ZONE) -> DataFrame:
    """Seven signed whole-minute delays (elapsed time in ``zone``) and the two target flags."""
    arrived = F.col("arrived_at")
    exit_delay = elapsed_minutes("decided_at", "left_at", zone)
    return stays.withColumns(
        {
            "d_triage": elapsed_minutes(arrived, "triaged_at", zone),
            "d_physician": elapsed_minutes(arrived, "physician_at", zone),
            "d_decision": elapsed_minutes(arrived, "decided_at", zone),
            "d_exit": elapsed_minutes(arrived, "left_at", zone),
            "d_decision_exit": exit_delay,
            "d_decision_exit_admitted": F.when(F.col("is_admitted"), exit_delay),
            "d_decision_exit_other": F.when(~F.col("is_admitted"), exit_delay),
        }
    ).withColumns(
        {
            "triage_lt15": F.col("d_triage") < TRIAGE_TARGET_MINUTES,
            "physician_lt60": F.col("d_physician") < PHYSICIAN_TARGET_MINUTES,
        }
    )


STAY_ATTRIBUTES = (
    "arrived_at", "triaged_at", "physician_at", "nurse_at", "decided_at", "left_at",
    "is_finished", "has_diagnosis", "has_severity", "disposition_raw",
)


def stays_of_parts(parts: DataFrame, sites: DataFrame, codes: EventCodes = CODES, zone: str = ZONE, by=()) -> DataFrame:
    """One row per (site, stay_id): milestones, flags, disposition, admission and delays, from :func:`visit_parts`."""
    attrs = stay_attributes(parts, sites, STAY_ATTRIBUTES, codes, by)
    classified = attrs.withColumns(
        {
            "disposition": F.lower("disposition_raw"),
            "is_admitted": classify_disposition("disposition_raw"),
        }
    )
    return add_delays(classified, zone).select(*STAY_COLUMNS, *by)


def stay_table(events: DataFrame, sites: DataFrame, codes: EventCodes = CODES, zone: str = ZONE) -> DataFrame:
    """:func:`stays_of_parts` straight from parsed log events."""
    return stays_of_parts(visit_parts(events, STAY_ATTRIBUTES, codes), sites, codes, zone)


def disposition_classes(stays: DataFrame) -> DataFrame:
    """One row per distinct disposition text (null included) with its class and stay count."""
    return stays.groupBy("disposition_raw").agg(F.count(F.lit(1)).alias("n_stays")).select(
        "disposition_raw",
        F.lower("disposition_raw").alias("disposition"),
        classify_disposition("disposition_raw").alias("is_admitted"),
        "n_stays",
    )
