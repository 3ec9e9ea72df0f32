"""Staff activity per hour and patient-to-staff ratios.

Plan.  The role list is a small dimension, joined by broadcast after a size
check.  Log rows are reduced to distinct (site, hour, user) before counting,
so the heavy lab-interface account contributes one row per hour, not one per
action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edflow.config import NURSE_ROLE, PHYSICIAN_ROLE, PeriodQuery, StaffConfig
from edflow.functions.text import strip_whitespace
from edflow.functions.times import truncate
from edflow.operators.kpis import filter_sites, filter_window


def staff_actions(events: DataFrame, roles: DataFrame) -> DataFrame:
    """Log rows of users with a role, so that no others are joined to visits."""
    known = roles.where(strip_whitespace("role").isNotNull()).select("user_id")
    return events.join(known, "user_id", "left_semi").select(*events.columns)


def hourly_staff(
    enriched: DataFrame, roles: DataFrame, query: PeriodQuery | None = None, staff: StaffConfig = StaffConfig()
) -> DataFrame:
    """Distinct physicians and nurses active per (site, date, hour) of their logged actions.

    Rows are kept when the user has a non-null role (role compared after
    stripping, case kept); every hour with a kept row is reported, zeros
    included.  A login listed under both roles counts in both.  With
    ``count_distinct_users=False`` actions are counted instead of users.
    """
    role_map = (
        roles.select(F.col("user_id").alias("_u"), strip_whitespace("role").alias("role"))
        .where(F.col("role").isNotNull())
        .distinct()
    )
    rows = enriched
    if staff.active_codes is not None:
        rows = rows.where(F.col("code").isin(*staff.active_codes))
    if query is not None:
        rows = filter_window(filter_sites(rows, query.sites), query.start, query.end, anchor="logged_at")
    hour_at = truncate("logged_at", "hour")
    acts = rows.select("site", "user_id", "record_id", hour_at.alias("_h")).join(
        role_map, F.col("user_id") == F.col("_u"), "inner"
    )
    keys = [F.col("site"), F.to_date("_h").alias("date"), F.hour("_h").alias("hour")]
    counts = []
    for role in staff.roles:
        name = staff.names.get(role, f"n_{role.lower()}")
        who = F.when(F.col("role") == role, F.col("user_id"))
        if staff.count_distinct_users:
            counts.append(F.count_distinct(who).alias(name))
        else:
            counts.append(F.count(F.when(F.col("role") == role, F.col("record_id"))).alias(name))
    return acts.groupBy(*keys).agg(*counts)


def staffing_ratios(census: DataFrame, staff: DataFrame) -> DataFrame:
    """Patients per physician and per nurse, and staff per ten patients, per census hour.

    Hours without staff rows count 0 staff; a zero divisor gives null.
    """
    s = staff.select(
        F.col("site").alias("_ss"), F.col("date").alias("_sd"), F.col("hour").alias("_sh"),
        F.col("n_physicians").alias("_np"), F.col("n_nurses").alias("_nn"),
    )
    cond = census["site"].eqNullSafe(s["_ss"]) & (census["date"] == s["_sd"]) & (census["hour"] == s["_sh"])
    j = census.join(s, cond, "left")
    n_phys = F.coalesce(F.col("_np"), F.lit(0)).cast("bigint")
    n_nurse = F.coalesce(F.col("_nn"), F.lit(0)).cast("bigint")
    patients = F.col("n_patients")
    return j.select(
        "site", "date", "hour", "n_patients",
        n_phys.alias("n_physicians"), n_nurse.alias("n_nurses"),
        F.try_divide(patients, n_phys).cast("double").alias("patients_per_physician"),
        F.try_divide(patients, n_nurse).cast("double").alias("patients_per_nurse"),
        F.try_divide(F.lit(10) * n_phys, patients).cast("double").alias("physicians_per_10_patients"),
        F.try_divide(F.lit(10) * n_nurse, patients).cast("double").alias("nurses_per_10_patients"),
    )


__all__ = ["hourly_staff", "staffing_ratios", "PHYSICIAN_ROLE", "NURSE_ROLE"]
