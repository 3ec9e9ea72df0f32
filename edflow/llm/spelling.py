"""Spelling variants: rare words one edit away from a much more common one.

All words form a trie, kept as a table of nodes.  Pairs of nodes whose texts are one edit apart walk down the trie
together, a level a turn; where both are words, these are neighbours.  Words with a common beginning share their states,
and a node has at most one branch for each letter, so no state meets an unbounded number of others.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edflow.llm.frames import stored

# Letters of words: A-Z, a-z and U+00C0 to U+00FF.
LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 7
LEAST_COUNT = 2
# A word is a variant of a near one that occurs at least this many times as often.
LEAST_RATIO = 10
# Words up to this length go through the trie, a level for each letter; longer ones are compared by equal halves.
TRIE_LENGTH = 48


def letter_runs(documents: DataFrame) -> DataFrame:
    """Every run of letters in whole texts, A-Z in lower case: (doc_id, word), one row an occurrence.  Null has none."""
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return documents.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))


def _nodes(words: DataFrame) -> DataFrame:
    """Trie of ``words`` (word, n): (level, node, letters, n), n being null where no word ends."""
    length = F.length("word")
    steps = words.select("word", "n", F.explode(F.sequence(F.lit(0), length)).alias("level"))
    steps = steps.select(
        "level", F.left("word", F.col("level")).alias("node"), F.when(F.col("level") == length, F.col("n")).alias("n"),
        F.when(F.col("level") < length, F.substring("word", F.col("level") + 1, F.lit(1))).alias("letter"),
    )
    nodes = steps.groupBy("level", "node").agg(F.array_sort(F.collect_set("letter")).alias("letters"), F.max("n").alias("n"))
    return stored(nodes.sortWithinPartitions("level"), "trie")


def _side(nodes: DataFrame, name: str) -> DataFrame:
    return nodes.select(F.col("node").alias(name), F.col("letters").alias(f"{name}_letters"), F.col("n").alias(f"{name}_n"))


def _trie_neighbours(words: DataFrame) -> DataFrame:
    """Pairs of words one edit apart, each once: (a, a_n, b, b_n)."""
    nodes = _nodes(words)
    last = nodes.agg(F.max("level")).first()[0] or 0
    started = None
    found = []
    for level in range(last + 1):
        here = nodes.where(F.col("level") == level)
        # b has one letter more than a; the same letter may not follow in a, as the edit then belongs behind it.
        longer = here.select(F.col("node").alias("a"), F.explode("letters").alias("extra"))
        longer = longer.select("a", F.concat("a", "extra").alias("b"), "extra")
        states = longer if started is None else longer.union(started)
        sides = states.join(_side(here, "a"), "a").join(_side(nodes.where(F.col("level").isin(level, level + 1)), "b"), "b")
        common = F.array_remove(F.array_intersect("a_letters", "b_letters"), F.coalesce("extra", F.lit("")))
        met = sides.select("a", "a_n", "b", "b_n", common.alias("common"))
        met = stored(met.where("size(common) > 0 or (a_n is not null and b_n is not null)"), "trie-level")
        found.append(met.where("a_n is not null and b_n is not null").drop("common"))
        # Different letters behind an equal beginning: one of them is replaced.
        letter, other = F.explode("letters").alias("x"), F.explode("letters").alias("y")
        replaced = here.select("node", "letters", letter).select("node", "x", other).where("x < y")
        replaced = replaced.select(F.concat("node", "x").alias("a"), F.concat("node", "y").alias("b"))
        onward = met.select("a", "b", F.explode("common").alias("next")).select(F.concat("a", "next").alias("a"), F.concat("b", "next").alias("b"))
        started = onward.union(replaced).withColumn("extra", F.lit(None).cast("string"))
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    return pairs


def _long_neighbours(words: DataFrame) -> DataFrame:
    """As :func:`_trie_neighbours`, for words too long for the trie: one half of both is equal, whatever the edit."""
    total = F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("total")
    sized = words.select("word", "n", total).withColumn("half", F.floor(F.col("total") / 2).cast("int"))
    ends = F.array(*[F.struct(F.lit(cut.__name__).alias("end"), cut(F.col("word"), F.col("half")).alias("text")) for cut in (F.left, F.right)])
    halves = sized.select("word", "n", "total", F.explode(ends).alias("half"))

    def side(name: str) -> DataFrame:
        return halves.select("total", "half", F.col("word").alias(name), F.col("n").alias(f"{name}_n"))

    met = side("a").join(side("b"), ["total", "half"]).where("a < b").where(F.greatest(F.length("a"), F.length("b")) == F.col("total"))
    return met.where(F.levenshtein("a", "b", 1) == 1).select("a", "a_n", "b", "b_n").distinct()


def neighbours(words: DataFrame) -> DataFrame:
    """Pairs of different words one insertion, deletion or replacement apart, each once, from ``words`` (word, n)."""
    short = _trie_neighbours(words.where(F.length("word") <= TRIE_LENGTH))
    # A pair with one long word may have one that just fits the trie.
    long = _long_neighbours(words.where(F.length("word") >= TRIE_LENGTH))
    return short.union(long.where(F.greatest(F.length("a"), F.length("b")) > TRIE_LENGTH))


def _followed(forms: DataFrame, steps: int) -> DataFrame:
    """(word, form) with each form replaced by the last one that forms lead to, after at most ``steps`` of them."""
    roots = forms
    for _ in range(math.ceil(math.log2(max(1, steps)))):
        onward = roots.select(F.col("word").alias("form"), F.col("form").alias("next"))
        roots = stored(roots.join(onward, "form", "left").select("word", F.coalesce("next", "form").alias("form")), "roots")
    return roots


def spelling_variants(runs: DataFrame) -> DataFrame:
    """Group words by their common spelling: (word, n, n_near, form, form_n, root).

    ``runs`` has a row for each occurrence of a ``word``; other columns are ignored and null words too.  Words of at
    least 7 code points that occur at least twice are returned.  ``n_near`` counts the words one edit away.  ``form`` is
    the most frequent of these (ties: the first in code-point order) if it occurs at least 10 times as often, else null;
    ``root`` is the last word that forms lead to, or the word itself.
    """
    counted = runs.where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count("*").alias("n"))
    words = stored(counted.where(F.col("n") >= LEAST_COUNT), "words")

    def towards(word: str, other: str) -> Column:
        return F.struct(F.col(word).alias("word"), F.struct((-F.col(f"{other}_n")).alias("rank"), F.col(other).alias("form")).alias("near"))

    both = neighbours(words).select(F.inline(F.array(towards("a", "b"), towards("b", "a"))))
    nearest = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("near"))
    rated = words.join(nearest, "word", "left").withColumn("form_n", -F.col("near.rank"))
    common = F.col("form_n") >= LEAST_RATIO * F.col("n")
    rated = stored(rated.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(common, F.col("near.form")).alias("form"),
                                F.when(common, F.col("form_n")).alias("form_n")), "rated-words")
    # Each form is at least 10 times as frequent as the one before it, which bounds how many can follow each other.
    most = words.agg(F.max("n")).first()[0] or 1
    roots = _followed(rated.where("form is not null").select("word", "form"), len(str(most)))
    return rated.join(roots.withColumnRenamed("form", "root"), "word", "left").withColumn("root", F.coalesce("root", "word"))


def spellings_of(documents: DataFrame) -> DataFrame:
    """:func:`spelling_variants` of the words in ``documents`` (doc_id, text)."""
    return spelling_variants(letter_runs(documents))
