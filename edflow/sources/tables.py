"""Table I/O at the edges of the jobs.

Tables are Parquet directories partitioned Hive-style (``month=2025-03``).
Replacing a partition uses Spark's own overwrite semantics: dynamic partition
overwrite for the partitions present in a result, and an overwrite of the
partition directory itself when a partition must end up empty.  Nothing here
deletes files by hand.
"""

from __future__ import annotations

from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Log events take over a quarter less room than with Spark's default.
COMPRESSION = "zstd"


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None, **options) -> DataFrame:
    """Read Parquet at ``path``; options pass through to the reader."""
    reader = spark.read.options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_csv(spark: SparkSession, path: str, schema: StructType, **options) -> DataFrame:
    """Read delimited text with a declared schema (never inferred); options pass through.

    Defaults keep text exactly: a header line, ``"`` quoting and escaping,
    multi-line values, no white-space trimming, and the empty string distinct
    from null.  :func:`write_csv` writes null as an unquoted empty field and
    empty text as ``""``; reading with a null marker other than the empty
    string keeps the two apart.  The marker is U+FFFF, a code point that no
    exchanged text may hold.
    """
    defaults = {
        "header": "true",
        "quote": '"',
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": "\uffff",
        "mode": "FAILFAST",
        "encoding": "UTF-8",
    }
    defaults.update(options)
    return spark.read.schema(schema).options(**defaults).csv(path)


def write_csv(df: DataFrame, path: str, **options) -> None:
    """Write delimited text readable by :func:`read_csv` with the same options."""
    defaults = {
        "header": "true",
        "quote": '"',
        "escape": '"',
        "nullValue": "",
        "emptyValue": '""',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "encoding": "UTF-8",
    }
    defaults.update(options)
    df.write.mode("overwrite").options(**defaults).csv(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` can be listed as a Parquet table."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException:
        return False


def write_partitions(
    df: DataFrame, path: str, partition_col: str, sort_by: Iterable[str] | None = None, spread: bool = True
) -> None:
    """Replace, in the table at ``path``, every partition present in ``df``.

    Partitions absent from ``df`` are left as stored (dynamic overwrite).
    With ``sort_by``, rows are hash-partitioned on (partition, sort keys), so
    a large partition is spread over many tasks, and sorted within each file
    for Parquet min/max data skipping.  (Range partitioning would sample the
    input first, running the whole upstream plan twice.)  Without ``spread``,
    rows stay in the tasks they are in: for a ``df`` whose last step was a shuffle.
    """
    out = df
    if sort_by:
        keys = [partition_col, *sort_by]
        out = (df.repartition(*keys) if spread else df).sortWithinPartitions(*keys)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", COMPRESSION)
        .partitionBy(partition_col)
        .parquet(path)
    )


def replace_partitions(
    df: DataFrame, path: str, partition_col: str, values: Iterable[str], sort_by: Iterable[str] | None = None, spread: bool = True
) -> None:
    """Replace exactly the partitions ``values`` of the table at ``path`` with ``df``'s rows.

    A listed partition with no rows in ``df`` ends up empty rather than keeping
    old rows: its directory is overwritten with an empty file.  Rows of ``df``
    outside ``values`` are not written.
    """
    values = [str(v) for v in values]
    seen = Observation()
    present = df.where(F.col(partition_col).isin(values)).observe(
        seen, F.collect_set(F.col(partition_col).cast("string")).alias("parts")
    )
    write_partitions(present, path, partition_col, sort_by, spread)
    try:
        written = set(seen.get["parts"] or [])
    except Py4JJavaError:
        # Spark drops the observation from a plan that it finds to be empty, and then can't return it.
        if not present.isEmpty():
            raise
        written = set()
    empty = df.where(F.lit(False)).drop(partition_col)
    for v in values:
        if v not in written:
            empty.coalesce(1).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition_col}={v}")


def read_partitioned(
    spark: SparkSession, path: str, schema: StructType, partition_col: str | None = None, values: Iterable | None = None
) -> DataFrame:
    """Read a partitioned table with a declared schema; optionally only some partitions.

    Filtering on the partition column prunes directories at planning time.
    A table that doesn't exist yet reads as empty.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(path)
    if partition_col is not None and values is not None:
        df = df.where(F.col(partition_col).isin(list(values)))
    return df


def read_partition(spark: SparkSession, path: str, schema: StructType, partition_col: str, value) -> DataFrame:
    """Read one partition, falling back to an older ``<path>/<value>.parquet`` layout."""
    hive = f"{path.rstrip('/')}/{partition_col}={value}"
    if path_exists(spark, hive):
        return spark.read.schema(schema).parquet(path).where(F.col(partition_col) == F.lit(value))
    legacy = f"{path.rstrip('/')}/{value}.parquet"
    data_schema = StructType([f for f in schema.fields if f.name != partition_col])
    return spark.read.schema(data_schema).parquet(legacy).withColumn(partition_col, F.lit(value))


def partition_counts(spark: SparkSession, path: str, partition_col: str) -> DataFrame:
    """Rows per partition of a written table, as (part STRING, n_rows BIGINT).

    Only the partition column is read, so Parquet answers from file metadata.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], "part string, n_rows bigint")
    df = spark.read.parquet(path)
    return df.groupBy(F.col(partition_col).cast("string").alias("part")).agg(F.count(F.lit(1)).alias("n_rows"))


def append_serving(df: DataFrame, path: str) -> bool:
    """Append a load to the serving table at ``path``; an empty load writes nothing.

    Returns whether rows were appended.  Earlier files are never rewritten.
    """
    if df.isEmpty():
        return False
    df.write.mode("append").parquet(path)
    return True


def read_serving(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the whole serving table; an absent table gives no rows."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
