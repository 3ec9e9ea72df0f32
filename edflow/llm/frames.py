"""Small helpers shared by the operators: intermediate tables, column packing, Arrow output."""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edflow.plans.workspace import new_run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the session's shared checkpoint folder and read it back.

    This cuts the lineage: a later stage that loses an executor rereads the table instead of repeating the work, and
    several consumers share one computation.  The folder stays until the checkpoint folder is cleaned.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def packed(df: DataFrame, keep: dict[str, str]) -> DataFrame:
    """Columns of ``keep`` (new name: old name) plus all others in one struct column, ``others``.

    Names of further input columns can then never clash with those an operator adds.
    """
    rest = [F.col(f"`{c}`") for c in df.columns if c not in keep.values()]
    others: Column = F.struct(*rest) if rest else F.struct(F.lit(0).alias("none"))
    return df.select(*[F.col(f"`{old}`").alias(new) for new, old in keep.items()], others.alias("others"))


def unpacked(df: DataFrame, source: DataFrame, names: dict[str, str]) -> DataFrame:
    """Undo :func:`packed`: columns of ``source`` in their order, then the added ones, which replace equal names."""
    added = [c for c in df.columns if c != "others" and c not in names]
    new = {old: name for name, old in names.items()}
    old = [c for c in source.columns if c not in added]
    return df.select(
        *[(F.col(new[c]) if c in new else F.col("others").getField(c)).alias(c) for c in old],
        *[F.col(c) for c in added],
    )


def parts(spark: SparkSession, total: float, each: float) -> int:
    """How many parts of about ``each`` units hold ``total``; at least one for each shuffle partition."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / each), 1)


# Bits for each value that a sieve holds, and at most in all.  Every executor keeps a row for 64 of them.
SIEVE_BITS = 16
MOST_SIEVE_BITS = 1 << 27


def sifted(rows: DataFrame, wanted: DataFrame, column: str, n_wanted: int) -> DataFrame:
    """The rows whose ``column`` occurs in ``wanted``, and a few others.

    Before a join of wide rows with few partners, this spares most of them the shuffle.  Hashes of the about ``n_wanted``
    wanted values are marked in a table of bits, so it is far smaller than they are and has a largest size.
    """
    place = F.pmod(F.xxhash64(column), F.lit(min(SIEVE_BITS * n_wanted + 64, MOST_SIEVE_BITS)))
    word, bit = F.shiftright(place, 6), (place % 64).cast("int")
    marks = wanted.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_bit"))
    marks = marks.groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    met = rows.join(F.broadcast(marks), word == F.col("_word"))
    return met.where(F.getbit("_bits", bit) == 1).select(*rows.columns)


def slice_names() -> Iterator[str]:
    """Names for the slices that a task deals its rows into, as hexadecimal text.

    They follow from the task's partition and the slice's position, so a repeated task names its slices as before.
    """
    task = TaskContext.get()
    for number in itertools.count():
        yield hashlib.blake2b(f"{task.partitionId() if task else 0}:{number}".encode(), digest_size=16).hexdigest()


def batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
