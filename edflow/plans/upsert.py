"""Upsert a reload into a stored partitioned table, keeping the newest version per key.

Only partitions that can change are rewritten: those of the reload, those
holding a stored row whose key the reload also carries (found with a
semi-join on the key, so nothing is broadcast), and those holding a key that
the stored table has twice or more, so that one row per key is left.  The merged partitions are
first staged in their own folder and then copied over the stored ones, so the
stored table is never read and overwritten by the same job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from edflow.operators.versions import latest_version
from edflow.sources.tables import COMPRESSION, read_partitioned, replace_partitions


def upsert(
    spark: SparkSession,
    path: str,
    schema: StructType,
    reload: DataFrame,
    keys,
    newest_first,
    partition_col: str,
    staging_path: str,
) -> list[str]:
    """Merge ``reload`` into the table at ``path``; returns the partitions rewritten."""
    keys = list(keys)
    stored = read_partitioned(spark, path, schema)
    cond = None
    rk = reload.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct()
    for k in keys:
        c = stored[k].eqNullSafe(rk[f"_k_{k}"])
        cond = c if cond is None else cond & c
    touched_stored = stored.join(rk, cond, "left_semi").select(partition_col)
    repeated = stored.groupBy(*keys).agg(F.collect_set(partition_col).alias("_parts"), F.count("*").alias("_rows"))
    repeated = repeated.where("_rows > 1").select(F.explode("_parts").alias(partition_col))
    changed = touched_stored.union(reload.select(partition_col)).union(repeated)
    parts = sorted({r[0] for r in changed.distinct().collect() if r[0] is not None})
    if not parts:
        return []
    before = stored.where(F.col(partition_col).isin(*parts))
    merged = latest_version(before, reload.select(*schema.fieldNames()), keys, newest_first)
    sort_keys = [k for k in keys if k != partition_col]
    (
        merged.repartition(partition_col, *sort_keys)
        .sortWithinPartitions(partition_col, *sort_keys)
        .write.mode("overwrite").option("compression", COMPRESSION).partitionBy(partition_col).parquet(staging_path)
    )
    staged = spark.read.schema(schema).parquet(staging_path)
    replace_partitions(staged, path, partition_col, parts, sort_by=sort_keys)
    return parts
