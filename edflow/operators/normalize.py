"""Column normalization rules, visit-key splitting, code refinement and dimension cleaning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edflow.functions.text import after_first, apply_rule, before_first, pad9, strip_whitespace

# Rules applied to the registry before matching: column -> ordered rule names.
REGISTRY_RULES = {
    "patient_id": ("strip", "pad9"),
    "visit_key": ("strip",),
    "stay_id": ("strip",),
    "arrival_text": ("ascii", "strip"),
}


def normalize_columns(df: DataFrame, rules: Mapping[str, Sequence[str]], *, strict: bool = True) -> DataFrame:
    """Apply ordered text rules per column (utf8, strip, upper, lower, pad9/zfill9, ascii).

    A rule naming a missing column raises when ``strict``, else is skipped; an
    unknown rule name always raises.  Other columns are unchanged.
    """
    present = set(df.columns)
    out: dict[str, Column] = {}
    for name, names in rules.items():
        expr = F.col(name)
        for rule in names:
            expr = apply_rule(expr, rule)
        if name not in present:
            if strict:
                raise ValueError(f"column {name!r} is missing; present: {df.columns}")
            continue
        out[name] = expr
    return df.withColumns(out) if out else df


def visit_index(key) -> Column:
    """Integer visit index: text between the first and any second '-', null unless all digits."""
    key = F.col(key) if isinstance(key, str) else key
    part = before_first(after_first(key, "-"), "-")
    return F.when(part.rlike("^[0-9]+$"), part.try_cast("bigint"))


def split_visit_key(registry: DataFrame) -> DataFrame:
    """Registry with padded patient ids and each visit key split into prefix and index.

    ``patient_id`` is stripped and padded to 9; ``visit_key`` stripped;
    ``key_prefix`` is the key up to its first '-' as written; ``visit_index``
    the integer after it (null when absent, empty or not an integer).
    """
    key = strip_whitespace("visit_key")
    return registry.select(
        "stay_id",
        pad9(strip_whitespace("patient_id")).alias("patient_id"),
        key.alias("visit_key"),
        before_first(key, "-").alias("key_prefix"),
        visit_index(key).alias("visit_index"),
    )


def refine_codes(events: DataFrame) -> DataFrame:
    """Split billing-style codes into qualifier, base code and reference part.

    ``FIN ACTES_B123`` gives prefix ``FIN``, code ``ACTES``, part ``B123``.
    """
    code = F.col("code")
    has_prefix = code.rlike(r"(?U)[A-Z]+\s+ACTES")
    step = events.select(
        "record_id",
        "code",
        F.when(has_prefix, before_first(code, " ")).alias("code_prefix"),
        F.when(has_prefix, after_first(code, " ")).otherwise(code).alias("_c"),
    )
    c = F.col("_c")
    has_part = c.rlike(r"_[a-zA-Z]?[0-9]{3,4}")
    return step.select(
        "record_id",
        "code",
        F.when(has_part, before_first(c, "_")).otherwise(c).alias("refined_code"),
        "code_prefix",
        F.when(has_part, after_first(c, "_")).alias("code_part"),
    )


def clean_units(units: DataFrame) -> DataFrame:
    """Unit dimension: unit, site and unit type as stripped text; every row kept."""
    return units.select(
        *[strip_whitespace(F.col(c).cast("string")).alias(c) for c in ("unit", "site", "unit_type")]
    )


def clean_boxes(boxes: DataFrame) -> DataFrame:
    """Room dimension: every text column stripped of surrounding white space; every row kept."""
    return boxes.select(
        *[
            strip_whitespace(F.col(f.name)).alias(f.name) if f.dataType.simpleString() == "string" else F.col(f.name)
            for f in boxes.schema.fields
        ]
    )
