"""Data-quality reports as DataFrames: conflicting arrivals, null profiles, duplicate keys, summaries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edflow.config import CODES
from edflow.functions.times import month_key
from edflow.operators.identity import first_by_record


def conflicting_arrivals(events: DataFrame, codes=CODES) -> DataFrame:
    """Visits whose log holds more than one distinct arrival text (null counts as a value).

    The check passes when the result is empty.
    """
    rows = events.where((F.col("code") == codes.arrival) & F.col("visit_key").isNotNull())
    per_visit = rows.groupBy("patient_id", "visit_key").agg(
        F.count_distinct(F.struct("detail")).alias("n_arrivals"),
        first_by_record("detail").alias("example"),
    )
    return per_visit.where(F.col("n_arrivals") > 1)


def match_quality(matches: DataFrame) -> DataFrame:
    """Per arrival month: visits, matched, unmatched, key-corrected, fanned-out and match rows."""
    per_visit = matches.groupBy("patient_id", "visit_key").agg(
        F.min(month_key("arrival_minute")).alias("month"),
        F.count(F.lit(1)).alias("_rows"),
        F.count("stay_id").alias("_matched"),
        F.count_if(F.col("key_differs")).alias("_corrected"),
    )
    return per_visit.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_visits"),
        F.count_if(F.col("_matched") > 0).alias("n_matched"),
        F.count_if(F.col("_matched") == 0).alias("n_unmatched"),
        F.count_if(F.col("_corrected") > 0).alias("n_corrected"),
        F.count_if(F.col("_rows") >= 2).alias("n_fanout"),
        F.sum("_rows").cast("bigint").alias("n_rows"),
    )


def null_profile(df: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` columns by null rate (ties by name), with null count, rate and table rows.

    One pass computes every column's null count; ranking runs on one row per column.
    """
    spark = df.sparkSession
    cols = df.columns
    if not cols:
        return spark.createDataFrame([], "column string, rank int, n_null bigint, null_rate double, n_rows bigint")
    counts = df.agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_c{i}") for i, c in enumerate(cols)]
    )
    stack = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_c{i}").alias("n_null")) for i, c in enumerate(cols)])
    )
    long = counts.select(F.col("_n").alias("n_rows"), stack.alias("s")).select(
        "s.column", "s.n_null", "n_rows"
    )
    rate = (F.col("n_null") / F.greatest(F.col("n_rows"), F.lit(1))).cast("double")
    ranked = long.withColumn("null_rate", rate).orderBy(F.desc("null_rate"), F.asc("column")).limit(top)
    w = Window.orderBy(F.desc("null_rate"), F.asc("column"))
    return ranked.select("column", F.row_number().over(w).cast("int").alias("rank"), "n_null", "null_rate", "n_rows")


def duplicate_keys(tables: Mapping[str, DataFrame], checks: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """Rows beyond the first per key for each (table, key columns) check.

    Distinct keys compare null equal to null.  Missing key columns are
    reported in ``missing`` and leave the counts null instead of failing.
    """
    parts = []
    spark: SparkSession | None = None
    for table, keys in checks:
        df = tables[table]
        spark = df.sparkSession
        missing = [k for k in keys if k not in df.columns]
        label = F.lit(table).alias("table"), F.lit(",".join(keys)).alias("key")
        if missing:
            parts.append(
                spark.range(1).select(
                    *label, F.lit(None).cast("bigint").alias("n_rows"), F.lit(None).cast("bigint").alias("n_keys"),
                    F.lit(None).cast("bigint").alias("n_duplicates"), F.lit(",".join(missing)).alias("missing"),
                )
            )
            continue
        per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
        parts.append(
            per_key.agg(F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_keys"))
            .select(*label, "n_rows", "n_keys", (F.col("n_rows") - F.col("n_keys")).alias("n_duplicates"),
                    F.lit("").alias("missing"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_summary(tables: Mapping[str, DataFrame], sample_rows: int = 5) -> DataFrame:
    """Per table: row count, ``name:type`` columns and the first rows in full-column order as JSON."""
    parts = []
    for name, df in tables.items():
        columns = ", ".join(f"{f.name}:{f.dataType.simpleString().lower()}" for f in df.schema.fields)
        order = [F.col(f"`{c}`").asc_nulls_first() for c in df.columns]
        sample = df.orderBy(*order).limit(sample_rows).select(
            F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), {"ignoreNullFields": "false"}).alias("j"),
            *[F.col(f"`{c}`").alias(f"_o{i}") for i, c in enumerate(df.columns)],
        )
        ordered = sample.agg(
            F.array_sort(F.collect_list(F.struct(*[F.col(f"_o{i}") for i in range(len(df.columns))], F.col("j"))))
            .alias("_s")
        ).select(F.lit(None).cast("bigint").alias("n_rows"), F.transform("_s", lambda s: s["j"]).alias("sample"))
        count = df.agg(F.count(F.lit(1)).alias("n_rows"), F.lit(None).cast("array<string>").alias("sample"))
        one = count.unionByName(ordered).agg(
            F.max("n_rows").alias("n_rows"), F.max(F.coalesce(F.size("sample"), F.lit(-1))).alias("_k"),
            F.max_by("sample", F.coalesce(F.size("sample"), F.lit(-1))).alias("sample"),
        )
        parts.append(one.select(F.lit(name).alias("table"), "n_rows", F.lit(columns).alias("columns"), "sample"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
