"""Documents sampled so that sources, languages and topics reach target shares of the tokens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edflow.llm.frames import stored

# Exponents that flatten the shares found in the corpus: 1 keeps them, 0 makes all values equal.
TARGETS: dict[str, float | dict[str, float]] = {"source": 0.7, "lang": 0.7, "topic": 0.7}
TOLERANCE = 1e-4
SWEEPS_PER_JOB = 4
MAX_JOBS = 25


def text_topic(text: Column) -> Column:
    """Coarse topic of a text by what it carries: licence terms, contact details, tables or plain prose."""
    return (
        F.when(F.lower(text).rlike("licen[sc]e"), "licensing").when(text.rlike("[A-Za-z0-9]@[A-Za-z0-9]"), "contact").when(F.contains(text, F.lit(" | ")), "tabular").otherwise("prose")
    )


def _wanted(cells: DataFrame, column: str, target: float | dict[str, float]) -> DataFrame:
    """Target share of each value of ``column``, summing to 1 over the values that have tokens."""
    totals = cells.groupBy(column).agg(F.sum("tokens").cast("double").alias("share"))
    if isinstance(target, dict):
        pairs = [x for value, weight in target.items() for x in (F.lit(value), F.lit(float(weight)))]
        share = F.coalesce(F.create_map(*pairs)[F.col(column)], F.lit(0.0))
    else:
        share = F.pow("share", F.lit(float(target)))
    return totals.select(column, share.alias("share")).select(column, (F.col("share") / F.sum("share").over(Window.partitionBy())).alias(f"want_{column}"))


def raked_weights(cells: DataFrame, targets: dict[str, float | dict[str, float]]) -> DataFrame:
    """Iterative proportional fitting of ``cells`` (one row per combination of the targets' columns, with ``tokens``).

    Adds ``weight``, the cell's share of the tokens after fitting.  One column after another is scaled to its target
    shares until every share is within ``TOLERANCE`` of its target.  Shares that can't be met together, such as a
    language that only an unwanted source has, are left at the last fit.
    """
    fitted = cells.where("tokens > 0").withColumn("weight", F.col("tokens").cast("double"))
    for column, target in targets.items():
        wanted = _wanted(cells.where("tokens > 0"), column, target).withColumnRenamed(column, "value")
        fitted = fitted.join(wanted, F.col(column).eqNullSafe(F.col("value"))).drop("value")
    fitted = stored(fitted, "cells")
    share = lambda column: F.sum("weight").over(Window.partitionBy(column))
    for _ in range(MAX_JOBS):
        for _ in range(SWEEPS_PER_JOB):
            for column in targets:
                total = share(column)
                fitted = fitted.withColumn("weight", F.when(total > 0, F.col("weight") * F.col(f"want_{column}") / total).otherwise(0.0))
        fitted = stored(fitted, "cells")
        gaps = fitted.select(*[F.abs(share(column) - F.col(f"want_{column}")).alias(column) for column in targets])
        if (gaps.agg(F.max(F.greatest(*targets, F.lit(0.0)))).first()[0] or 0.0) < TOLERANCE:
            break
    return fitted.select(*targets, "tokens", "weight")


def mix_sources(documents: DataFrame, targets: dict[str, float | dict[str, float]] = TARGETS, size: float = 1.0, seed: int = 17) -> DataFrame:
    """Sample documents so that their tokens reach the targets' shares; adds ``tokens``, ``rate`` and ``copies``.

    ``targets`` gives for each column either the wanted weight of its values (others get none) or an exponent that
    flattens the shares found.  ``rate`` is the number of times a document of its kind should appear in a mix of
    ``size`` times the corpus's tokens.  ``copies`` is that number rounded up or down by a draw that depends on
    ``doc_id`` and ``seed`` alone; documents that get none are left out, so repeated rows share one fate.  Null values
    form a kind of their own, documents without words are never drawn.  Tokens are runs free of ASCII white space.
    """
    added = ["tokens", "rate", "copies"]
    counted = documents.select(*[c for c in documents.columns if c not in added], F.coalesce(F.regexp_count("text", F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long").alias("tokens"))
    cells = stored(counted.groupBy(*targets).agg(F.sum("tokens").alias("tokens")), "cells")
    weights = raked_weights(cells, targets)
    whole = F.sum("tokens").over(Window.partitionBy())
    kinds = weights.select(F.struct(*targets).alias("kind"), (F.col("weight") * whole * size / F.col("tokens")).alias("rate"))
    # One row for each kind of document, read back from a small file: Spark sees its size and broadcasts it.
    kinds = stored(kinds.select(F.to_json("kind").alias("kind_of_document"), "rate"), "rates")
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) / F.lit(float(1 << 52))
    drawn = counted.withColumn("kind_of_document", F.to_json(F.struct(*targets))).join(kinds, "kind_of_document").drop("kind_of_document")
    return drawn.where("tokens > 0").withColumn("copies", F.floor(F.col("rate") + draw).cast("int")).where("copies > 0")


def training_mix(spark, folder: str) -> DataFrame:
    """A sample of all documents with flatter shares of sources, languages and topics."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").withColumn("topic", text_topic(F.col("text")))
    return mix_sources(documents).drop("text", "n_chars")
