"""Batch polling of the raw log: which batches to load, and a poll that loads them with a stored cursor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edflow.config import BATCH_SIZE
from edflow.plans import ingest
from edflow.plans.warehouse import Warehouse
from edflow.sources.tables import path_exists


def _records_from(raw: DataFrame, batch: int, size: int) -> DataFrame:
    """Records of ``batch`` and later ones, by a range of record numbers that reaches the Parquet scan."""
    return raw.where(F.col("record_id") > F.lit((batch - 1) * size)) if batch > 1 else raw


def _highest_batch(raw: DataFrame, cursor: int, size: int) -> int:
    """Batch of the highest record, 0 for an empty log; reads the log from the cursor's batch on if it reaches so far."""
    top = F.max("record_id")
    found = _records_from(raw, cursor, size).agg(ingest.batch_of(top, size)).first()[0]
    if found is None and cursor > 1:
        found = raw.agg(ingest.batch_of(top, size)).first()[0]
    return found or 0


def pending_batches(raw: DataFrame, cursor: int = 0, size: int = BATCH_SIZE) -> DataFrame:
    """Batches a poll must load: every batch after ``cursor`` plus the last two, with record counts.

    ``n`` is the batch of the highest record; batches 1..n with no rows are
    listed with 0 rows.  An empty log gives no rows.  Batches before the first
    one listed aren't read.
    """
    n = _highest_batch(raw, cursor, size)
    first = max(1, min(cursor + 1, n - 1))
    per_batch = _records_from(raw, first, size).select(ingest.batch_of("record_id", size).alias("batch"), "record_id").groupBy("batch").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("record_id").alias("first_record"), F.max("record_id").alias("last_record")
    )
    wanted = raw.sparkSession.range(first, max(first, n + 1)).withColumnRenamed("id", "batch")
    return wanted.join(per_batch, "batch", "left").select(
        "batch", F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"), "first_record", "last_record"
    )


def read_cursor(spark: SparkSession, wh: Warehouse) -> int:
    """Last batch already loaded (0 when nothing was ever loaded)."""
    if not path_exists(spark, wh.cursor):
        return 0
    row = spark.read.parquet(wh.cursor).agg(F.max("cursor").alias("c")).first()
    return int(row["c"]) if row and row["c"] is not None else 0


def write_cursor(spark: SparkSession, wh: Warehouse, cursor: int) -> None:
    spark.createDataFrame([(int(cursor),)], "cursor bigint").coalesce(1).write.mode("overwrite").parquet(wh.cursor)


def poll(raw: DataFrame, wh: Warehouse, size: int = BATCH_SIZE) -> int:
    """One poll: load the pending batches for the stored cursor, then store cursor = n.

    Reloaded batches replace their partitions; the cursor is written only
    after the batches, so a poll stopped midway is simply redone.
    """
    spark = raw.sparkSession
    cursor = read_cursor(spark, wh)
    pending = [r["batch"] for r in pending_batches(raw, cursor, size).select("batch").collect()]
    if not pending:
        return cursor
    ingest.write_log_batches(_records_from(raw, min(pending), size), wh, pending, size)
    n = max(pending)
    write_cursor(spark, wh, n)
    return n
