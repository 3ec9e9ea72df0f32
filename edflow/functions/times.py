"""Time expressions on wall-clock TIMESTAMP_NTZ values.

Spark's ``date_trunc`` and ``to_timestamp`` return session-zoned timestamps,
which move wall-clock times that fall into a clock-change gap of the session
zone.  The helpers here build NTZ values from their fields instead, so the
results never depend on ``spark.sql.session.timeZone``.

Elapsed time is measured between UTC instants: ``to_utc`` reads a wall-clock
time in the department's zone (a time inside the spring-forward gap counts one
hour later, a repeated autumn time as its earlier, summer-time instant).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from edflow.config import ZONE

_SLASHED = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"
_SLASHED_PADDED = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})\z"
_SLASHED_LOOSE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})\z"
_COMPACT = r"^[0-9]{14}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fields(c: Column, pattern: str, order: tuple[int, int, int, int, int]) -> Column:
    """Build an NTZ from regex groups (year, month, day, hour, minute); null if invalid."""
    g = [F.regexp_extract(c, pattern, i).cast("int") for i in order]
    ts = F.try_make_timestamp_ntz(g[0], g[1], g[2], g[3], g[4], F.lit(0))
    return F.when(c.rlike(pattern) & (g[3] <= 23) & (g[4] <= 59), ts)


def parse_day_month_year(c, *, padded: bool = False, loose_minutes: bool = False) -> Column:
    """Read ``dd/MM/yyyy HH:mm``; the whole text must fit, else null.

    By default day, month and hour take one or two digits and minutes two.
    ``padded`` requires two digits everywhere; ``loose_minutes`` accepts one-digit minutes.
    """
    c = _col(c)
    pattern = _SLASHED_PADDED if padded else (_SLASHED_LOOSE if loose_minutes else _SLASHED)
    return _fields(c, pattern, (3, 2, 1, 4, 5))


def parse_compact(c) -> Column:
    """Read ``yyyyMMddHHmmss`` strictly; null when it doesn't fit."""
    c = _col(c)

    def part(pos, n):
        return F.substring(c, pos, n).cast("int")

    sec = part(13, 2)
    ts = F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), sec)
    return F.when(c.rlike(_COMPACT) & (part(9, 2) <= 23) & (part(11, 2) <= 59) & (sec <= 59), ts)


def event_time(detail) -> Column:
    """Event time written in a milestone detail: ``d/M/yyyy H:mm`` first, then ``yyyyMMddHHmmss``."""
    return F.coalesce(parse_day_month_year(detail), parse_compact(detail))


def to_utc(c, zone: str = ZONE) -> Column:
    """Wall-clock time in ``zone`` -> UTC wall clock (both NTZ)."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), _col(c))


def from_utc(c, zone: str = ZONE) -> Column:
    """UTC wall clock -> wall-clock time in ``zone`` (both NTZ)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(c))


def seconds_between(start_utc: Column, end_utc: Column) -> Column:
    """Signed whole seconds between two UTC wall-clock times.

    Subtracting NTZ values gives an interval free of any zone; ``timestamp_diff`` would read them in the session's.
    """
    gap = end_utc - start_utc
    return (F.extract(F.lit("DAY"), gap) * 86400 + F.extract(F.lit("HOUR"), gap) * 3600
            + F.extract(F.lit("MINUTE"), gap) * 60 + F.floor(F.extract(F.lit("SECOND"), gap))).cast("bigint")


def elapsed_minutes(start, end, zone: str = ZONE) -> Column:
    """Signed elapsed whole minutes from ``start`` to ``end``, truncated toward zero."""
    gap = to_utc(end, zone) - to_utc(start, zone)
    return (F.extract(F.lit("DAY"), gap) * 1440 + F.extract(F.lit("HOUR"), gap) * 60
            + F.extract(F.lit("MINUTE"), gap)).cast("bigint")


def truncate(c, unit: str) -> Column:
    """Truncate an NTZ to minute, hour, day, week (Monday) or month, staying NTZ."""
    c = _col(c)
    if unit == "minute":
        return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.lit(0))
    if unit == "hour":
        return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))
    day = F.to_date(c)
    if unit == "day":
        return day.cast("timestamp_ntz")
    if unit == "week":
        # dayofweek: Sunday = 1 ... Saturday = 7; days back to Monday = (dow + 5) % 7.
        return F.date_sub(day, (F.dayofweek(day) + 5) % 7).cast("timestamp_ntz")
    if unit == "month":
        return F.trunc(day, "month").cast("timestamp_ntz")
    raise ValueError(f"unknown truncation unit {unit!r}")


def month_key(c) -> Column:
    """``yyyy-MM`` text of an NTZ (zone-free)."""
    c = _col(c)
    return F.concat(F.lpad(F.year(c).cast("string"), 4, "0"), F.lit("-"), F.lpad(F.month(c).cast("string"), 2, "0"))
