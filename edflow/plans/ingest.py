"""Bronze jobs: raw-log batches, monthly events, monthly registry, cleaned dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edflow.config import BATCH_SIZE
from edflow.functions.times import month_key, parse_day_month_year
from edflow.operators import logparse, normalize
from edflow.plans import schemas
from edflow.plans.warehouse import Warehouse
from edflow.sources.tables import partition_counts, read_partitioned, replace_partitions, write_partitions


def batch_of(record_id, size: int = BATCH_SIZE):
    """Batch number of a record: (record_id - 1) div size + 1 (truncating), so 1,000,000 is in batch 1."""
    rid = F.col(record_id) if isinstance(record_id, str) else record_id
    return ((rid - F.lit(1)) / F.lit(size)).cast("bigint") + F.lit(1)


# A batch is written by up to so many tasks, each with a range of its record numbers.
PIECES_PER_BATCH = 8


def log_batches(raw: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Distinct (record_id, line) rows with their batch number.

    The one shuffle brings ranges of record numbers together, so that a batch lies in few tasks, however many there are.
    """
    piece = F.floor((F.col("record_id") - 1) / F.lit(max(1, size // PIECES_PER_BATCH)))
    pieces = raw.select("record_id", "line", piece.alias("piece")).repartition("piece")
    distinct = pieces.dropDuplicates(["piece", "record_id", "line"])
    return distinct.select("record_id", "line", batch_of("record_id", size).alias("batch"))


def registry_months(registry: DataFrame) -> DataFrame:
    """Registry rows with a leniently read arrival (``d/M/yyyy H:m``) and its month; unreadable rows drop."""
    arrival = parse_day_month_year(F.col("arrival_text"), loose_minutes=True)
    return (
        registry.select(*registry.columns, arrival.alias("arrival_at"))
        .where(F.col("arrival_at").isNotNull())
        .withColumn("month", month_key("arrival_at"))
    )


def write_log_batches(raw: DataFrame, wh: Warehouse, batches=None, size: int = BATCH_SIZE) -> DataFrame:
    """Write (or replace) batch partitions of the raw log, and report the table's rows per batch.

    The report, (part, n_rows), is stored as ``log_batch_rows`` and returned.
    """
    rows = log_batches(raw, size)
    if batches is None:
        write_partitions(rows, wh.log_batches, "batch", sort_by=["record_id"], spread=False)
    else:
        replace_partitions(rows, wh.log_batches, "batch", [str(b) for b in batches], sort_by=["record_id"], spread=False)
    counts = partition_counts(raw.sparkSession, wh.log_batches, "batch")
    counts.coalesce(1).write.mode("overwrite").parquet(wh.report("log_batch_rows"))
    return raw.sparkSession.read.schema(counts.schema).parquet(wh.report("log_batch_rows"))


def write_log_events(events: DataFrame, wh: Warehouse, months=None) -> None:
    """Write monthly event partitions; with ``months``, replace exactly those months.

    Events come from the shuffle that drops repeated lines, which has spread them over the tasks already.
    """
    if months is None:
        write_partitions(events, wh.log_events, "month", sort_by=["visit_key", "record_id"], spread=False)
    else:
        replace_partitions(events, wh.log_events, "month", months, sort_by=["visit_key", "record_id"], spread=False)


def write_registry_months(registry: DataFrame, wh: Warehouse, months=None) -> None:
    """Write monthly registry partitions; with ``months``, replace exactly those months."""
    rows = registry_months(registry)
    if months is None:
        write_partitions(rows, wh.registry_months, "month", sort_by=["patient_id"])
    else:
        replace_partitions(rows, wh.registry_months, "month", months, sort_by=["patient_id"])


def write_units(units: DataFrame, wh: Warehouse) -> None:
    """Write the cleaned unit dimension (small, one file)."""
    normalize.clean_units(units).coalesce(1).write.mode("overwrite").parquet(wh.units)


def write_boxes(boxes: DataFrame, wh: Warehouse) -> None:
    """Write the cleaned room dimension (small, one file)."""
    normalize.clean_boxes(boxes).coalesce(1).write.mode("overwrite").parquet(wh.boxes)


def write_dimensions(units: DataFrame, boxes: DataFrame, wh: Warehouse) -> None:
    """Write both dimensions."""
    write_units(units, wh)
    write_boxes(boxes, wh)


def read_events(wh: Warehouse, spark, months=None) -> DataFrame:
    return read_partitioned(spark, wh.log_events, schemas.LOG_EVENTS, "month", months)


def read_registry_months(wh: Warehouse, spark, months=None) -> DataFrame:
    return read_partitioned(spark, wh.registry_months, schemas.REGISTRY_MONTHS, "month", months)
