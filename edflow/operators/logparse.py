"""Audit-log parsing: one raw line -> typed event columns, as one staged projection.

A raw line looks like::

    <yyyyMMdd><HHmm><user>@<workstation> <action> [<patient>-<visit>] <code>:<detail>[::<state>]

Parsing is a pure per-row projection (no shuffle, no UDF).  It is staged in
named columns so each intermediate split is computed once per row.  No row is
ever dropped by the parser; a line that does not fit the layout yields nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edflow.config import UNSPLIT_ACTIONS
from edflow.functions.text import after_first, before_first, decode_escapes, strip_whitespace
from edflow.functions.times import month_key, parse_compact

PARSED_COLUMNS = (
    "line", "record_id", "log_date", "log_time", "user_id", "workstation", "action", "visit_key",
    "code", "detail", "state", "patient_id", "visit_id", "logged_text", "logged_at", "clean_detail",
)

EVENT_COLUMNS = (
    "record_id", "log_date", "log_time", "user_id", "workstation", "action", "visit_key", "code",
    "detail", "state", "patient_id", "visit_id", "logged_text", "logged_at",
)

_CODE_REF = r"_[A-Z]?[0-9]{3,4}"


def decoded_lines(raw: DataFrame) -> DataFrame:
    """One row per raw row (repeats kept): ``record_id`` and the decoded ``text``."""
    return raw.select("record_id", decode_escapes("line").alias("text"))


def _part(parts, i: int):
    return F.get(F.col(parts), i)


def log_time(line) -> Column:
    """The log time of a raw line, equal to ``logged_at`` of :func:`parse_log`.

    Decoding never makes or removes a digit, so a line has a time only if its first 12 characters are the digits of one.
    """
    return parse_compact(F.concat(F.substring(line, 1, 12), F.lit("00")))


def log_month(line) -> Column:
    """The month (``yyyy-MM``) of a raw line's log time, null without one."""
    month = F.concat(F.substring(line, 1, 4), F.lit("-"), F.substring(line, 5, 2))
    return F.when(log_time(line).isNotNull(), month)


def parse_log(raw: DataFrame) -> DataFrame:
    """Split every raw line into header, action, visit key, code, detail and state.

    Steps, in order: decode escapes; header = text before the first space;
    action = next word; rest = remainder.  The first word of rest is the visit
    key when it starts with a digit and the action is not ``LOGIN``.  Cache
    dumps (action containing ``INFOS_CACHE``) keep its last 11 characters as
    action and the body minus those as payload.  ``::`` separates detail from
    state.  Unless the action is one of ``UNSPLIT_ACTIONS``, the detail splits
    into code and detail at its first ':' or, failing that, at its first '_'
    when it holds a code reference such as ``_B123``.

    Each stage reads the previous one's columns, and looks for plain text rather than patterns.  The parsed
    columns leave through a one-row ``inline`` generator: predicates on them
    are evaluated on the computed values instead of being pushed below the
    parse as a copy of the whole expression tree.
    """
    s1 = raw.select("record_id", "line", decode_escapes("line").alias("_t"))
    # header, action, first word of rest, remainder after it
    s2 = s1.select("record_id", "line", "_t", F.split("_t", " ", 4).alias("_p"))
    s3 = s2.select(
        "record_id",
        "line",
        _part("_p", 0).alias("_header"),
        _part("_p", 1).alias("_action0"),
        _part("_p", 2).alias("_first"),
        _part("_p", 3).alias("_after"),
    )
    first, action0 = F.col("_first"), F.col("_action0")
    rest = F.when(first.isNotNull(), F.concat_ws(" ", first, F.col("_after")))
    body = F.concat_ws(" ", action0, first, F.col("_after"))
    is_key = F.substring(first, 1, 1).between("0", "9") & (action0 != F.lit("LOGIN"))
    cache = F.coalesce(action0.contains("INFOS_CACHE"), F.lit(False))
    s4 = s3.select(
        "record_id",
        "line",
        "_header",
        F.when(is_key, first).alias("visit_key"),
        F.when(cache, F.right(action0, F.lit(11))).otherwise(action0).alias("action"),
        F.when(cache, F.substring(body, F.lit(1), F.length(body) - 11))
        .when(is_key, F.col("_after"))
        .otherwise(rest)
        .alias("_payload"),
    )
    s5 = s4.select(
        "record_id",
        "line",
        "_header",
        "visit_key",
        "action",
        before_first("_payload", "::").alias("clean_detail"),
        F.coalesce(F.regexp_replace(after_first("_payload", "::"), "^:+", ""), F.lit("")).alias("state"),
    )
    cd = F.col("clean_detail")
    splittable = ~F.col("action").isin(*UNSPLIT_ACTIONS)
    # where the code ends: at the first ':' or, failing that, at the '_' of a code reference
    cut = F.when(splittable & cd.contains(":"), F.instr(cd, ":")).when(splittable & cd.contains("_") & cd.rlike(_CODE_REF), F.instr(cd, "_"))
    s6 = s5.select("*", cut.alias("_cut"))
    cut, header = F.col("_cut"), F.col("_header")
    s7 = s6.select(
        "line",
        "record_id",
        F.substring(header, 1, 8).alias("log_date"),
        F.substring(header, 9, 4).alias("log_time"),
        F.substring(before_first(header, "@"), F.lit(13), F.lit(2147483647)).alias("user_id"),
        before_first(after_first(header, "@"), "@").alias("workstation"),
        "action",
        "visit_key",
        F.when(cut.isNotNull(), F.substring(cd, F.lit(1), cut - 1)).alias("code"),
        F.when(cut.isNotNull(), F.substring(cd, cut + 1, F.lit(2147483647))).otherwise(cd).alias("detail"),
        "state",
        before_first("visit_key", "-").alias("patient_id"),
        before_first(after_first("visit_key", "-"), "-").alias("visit_id"),
        F.concat(
            F.substring(header, 1, 4), F.lit("-"), F.substring(header, 5, 2), F.lit("-"), F.substring(header, 7, 2),
            F.lit(" "), F.substring(header, 9, 2), F.lit(":"), F.substring(header, 11, 2),
        ).alias("logged_text"),
        log_time(header).alias("logged_at"),
        "clean_detail",
    )
    return s7.select(F.inline(F.array(F.struct(*PARSED_COLUMNS))))


def normalize_keys(events: DataFrame) -> DataFrame:
    """Strip and upper-case user, workstation, action and code; detail is untouched."""
    return events.withColumns(
        {c: F.upper(strip_whitespace(c)) for c in ("user_id", "workstation", "action", "code")}
    )


def dedupe_raw(raw: DataFrame) -> DataFrame:
    """Keep each distinct (record_id, line) once; two null lines are equal."""
    return raw.select("record_id", "line").dropDuplicates(["record_id", "line"])


def may_hold_codes(line, codes) -> Column:
    """Cheap test on the raw line that holds for every line whose parsed code is in ``codes``.

    A normalized code is an upper-cased piece of the decoded line, and decoding
    only yields white space and ``/ ; \\`` characters, so the upper-cased raw
    line contains the code as written (codes hold letters, digits and '_').
    """
    def holds_any(upper: Column) -> Column:
        test = F.lit(False)
        for c in codes:
            test |= upper.contains(c)
        return test

    # As an element of an array, the upper-cased line is computed once for all codes.
    return F.exists(F.array(F.upper(line)), holds_any)


def spread(lines: DataFrame) -> DataFrame:
    """Deal lines out to every core where the scan has fewer tasks than that, as with a file of few row groups."""
    cores = lines.sparkSession.sparkContext.defaultParallelism
    return lines.repartition(cores) if lines.rdd.getNumPartitions() < cores else lines


def log_events(raw: DataFrame, codes=None, distinct: bool = True, months=None) -> DataFrame:
    """Deduplicated, parsed and key-normalized events with a readable log time, plus ``month``.

    This is the event table every later job reads.  The only shuffle is the
    deduplication on (record_id, line); parsing runs after it, map-side.
    With ``codes``, only events of those codes are returned, and lines that
    cannot hold them are dropped on the raw side, before the shuffle.  Without
    ``distinct``, repeated rows stay and a large log isn't shuffled.  ``months`` (``yyyy-MM``) keeps events logged in these;
    other lines are dropped before the shuffle too.
    """
    if months is not None:
        months = sorted(set(months))
        raw = raw.where(log_month("line").isin(months))
    if codes is not None:
        codes = sorted(set(codes))
        raw = raw.where(may_hold_codes("line", codes))
    events = normalize_keys(parse_log(dedupe_raw(raw) if distinct else spread(raw)))
    events = events.where(F.col("logged_at").isNotNull())
    if codes is not None:
        events = events.where(F.col("code").isin(*codes))
    return events.select(*EVENT_COLUMNS, month_key("logged_at").alias("month"))
