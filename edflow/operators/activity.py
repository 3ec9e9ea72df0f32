"""Monthly activity of care units, under each rule that credits a stay to a unit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edflow.functions.times import month_key
from edflow.operators import identity

EVERY_UNIT = "all"
RULES = ("first", "last", *identity.PREFERRED_UNIT_TYPES, EVERY_UNIT)


def unit_activity(links: DataFrame, candidates: DataFrame, stays: DataFrame, rules=RULES) -> DataFrame:
    """Stays, admissions and median length per rule, month of arrival and care unit.

    ``links`` are the visits' stays and corrected keys, ``candidates`` the units of each key, ``stays`` one row per
    stay id.  A rule is a strategy of :func:`edflow.operators.identity.pick_unit`, or ``all`` to credit every unit of a
    stay.  Visits without a unit credit their stay to a null unit.
    """
    chosen = identity.pick_unit(candidates, [r for r in rules if r != EVERY_UNIT])
    if EVERY_UNIT in rules:
        chosen = chosen.unionByName(candidates.select("corrected_key", F.lit(EVERY_UNIT).alias("strategy"), "unit", "site", "unit_type"))
    met = links.select("stay_id", "corrected_key").distinct().join(chosen, "corrected_key", "left")
    every = F.array(*[F.lit(r) for r in rules])
    strategy = F.explode(F.when(F.col("strategy").isNull(), every).otherwise(F.array("strategy")))
    credited = met.select(strategy.alias("strategy"), "stay_id", "unit", "site", "unit_type").distinct()
    facts = stays.select("stay_id", month_key("arrived_at").alias("month"), "is_admitted", "d_exit")
    return credited.join(facts, "stay_id").groupBy("strategy", "month", "unit", "site", "unit_type").agg(
        F.count("*").alias("n_stays"), F.count_if("is_admitted").alias("n_admitted"), F.median("d_exit").alias("median_exit")
    )
