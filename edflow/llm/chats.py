"""Logged conversations collapsed to their longest snapshots and rendered as training text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TURN_FORMAT = "<|%s|>\n%s<|end|>\n"


def _said(column: str):
    return F.coalesce(column, F.lit(""))


def _turn_hashes() -> list:
    """Two hashes of what a turn says; they also put turns with the same number in order."""
    return [F.xxhash64(F.lit(k), _said("role"), _said("text")).alias(f"h{k}") for k in (1, 2)]


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Conversations that no other one continues: (conv_id, n_turns, n_equal).

    A service that logs a conversation after every turn stores each beginning as a conversation of its own.  Every
    turn gets a hash of all turns up to it, a running exclusive-or of position-bound hashes, kept twice with different
    seeds.  A conversation goes if its last hash is an inner hash of any other; of equal ones the least id stays, and
    ``n_equal`` counts them.  Only hashes are shuffled, and equal ones are combined before they are joined.
    """
    hashed = turns.where("conv_id is not null").select("conv_id", "turn", *_turn_hashes())
    order = Window.partitionBy("conv_id").orderBy("turn", "h1", "h2")
    repeated = F.col("turn").eqNullSafe(F.lag("turn").over(order)) & (F.col("h1") == F.lag("h1").over(order)) & (F.row_number().over(order) > 1)
    marked = hashed.withColumn("new", F.when(repeated, 0).otherwise(1)).withColumn("last", F.lead("h1").over(order).isNull())
    placed = marked.withColumn("position", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    up_to = order.rowsBetween(Window.unboundedPreceding, 0)
    prefixes = placed.select(
        "conv_id", "last", "position",
        *[F.bit_xor(F.when(F.col("new") == 1, F.xxhash64("position", f"h{k}")).otherwise(F.lit(0).cast("long"))).over(up_to).alias(f"p{k}") for k in (1, 2)],
    )
    key = ["position", "p1", "p2"]
    whole = prefixes.where("last").groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_equal"))
    # A repeated last turn leaves an inner row with the hash of the whole: it mustn't rule out its own conversation.
    inner = prefixes.withColumn("next", F.lead("position").over(Window.partitionBy("conv_id").orderBy("position", "last")))
    inner = inner.where("next > position").select(*key).distinct()
    return whole.join(inner, key, "left_anti").select("conv_id", F.col("position").alias("n_turns"), "n_equal")


def render_conversations(turns: DataFrame, turn_format: str = TURN_FORMAT) -> DataFrame:
    """Each maximal conversation as one text: (conv_id, n_turns, n_equal, chat).

    ``turns`` has conv_id, turn, role and text.  Turns come in order of ``turn`` (null first; ties by the hash of what
    they say, the order in which beginnings are compared); a repeated row counts once.  Null roles and texts count as
    empty.  Rows without a conversation id belong to none.

    A marker inside a text or role can't pass for a turn of its own: ``<|`` gets a backslash after the ``<``, and in
    roles ``|>`` one after the ``|``.  Taking one backslash away from each such place gives the text back.
    """
    kept = maximal_conversations(turns)
    escaped = lambda column: F.regexp_replace(column, r"<(\\*)\|", r"<\\$1|")
    role = F.regexp_replace(escaped(_said("role")), r"\|(\\*)>", r"|\\$1>")
    said = turns.select("conv_id", F.struct("turn", *_turn_hashes(), role.alias("role"), escaped(_said("text")).alias("text")).alias("said"))
    in_order = F.array_sort(F.collect_set("said"))
    chat = F.array_join(F.transform(in_order, lambda x: F.format_string(turn_format, x["role"], x["text"])), "")
    return kept.join(said, "conv_id").groupBy("conv_id", "n_turns", "n_equal").agg(chat.alias("chat"))


def training_chats(spark, folder: str) -> DataFrame:
    """All logged conversations, each once in its longest form, as training text."""
    return render_conversations(spark.read.parquet(f"{folder}/conversations.parquet"))
