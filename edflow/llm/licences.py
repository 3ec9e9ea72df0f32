"""Licence notices found inside longer texts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
CONTAINED = 0.75
# Chance that a window with a notice of the least required overlap shares a band with it.
FOUND = 0.9999

# Wordings by which common licences are declared in file headers and page footers.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "MIT-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}


def _shingles(text: Column) -> Column:
    """Hashes of all runs of 5 words (letters and digits, in lower case), in reading order."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def hashes(w: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(w) - SHINGLE_WORDS)
        return F.when(F.size(w) >= SHINGLE_WORDS, F.transform(places, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE_WORDS)]))).otherwise(F.array().cast("array<bigint>"))

    # A one-element array gives the word list a name, so that it is made once for each text.
    return F.coalesce(F.get(F.transform(F.array(words), hashes), F.lit(0)), F.array().cast("array<bigint>"))


def _bands(shingles: Column, count: int) -> Column:
    """MinHash bands of one row: the least of the shingles' hashes under each of ``count`` seeds."""

    def band(seed: int) -> Column:
        return F.struct(F.lit(seed).alias("band"), F.array_min(F.transform(shingles, lambda x: F.xxhash64(x, F.lit(seed)))).alias("least"))

    return F.array(*map(band, range(count)))


def licence_notices(documents: DataFrame, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Notices that each document carries: (doc_id, licence, containment), the largest share of the notice's shingles.

    Texts are cut into windows of twice a notice's length that overlap by half, so a notice always lies whole in one.
    MinHash bands retrieve the notices that a window may hold: with ``count`` bands of one row each the chance to miss
    one is ``(1 - similarity) ** count``, at most ``1 - FOUND`` for the least similarity that a window holding 75 % of
    a notice can have.  The notice's shingles are then looked up exactly.

    ``notices`` is a short list given by the caller; those of under 5 words can't be found.  Documents without a
    notice have no row; null and empty texts hold none.  Repeated rows of a document give one row for each notice.
    """
    spark = documents.sparkSession
    given = F.explode(F.array(*[F.struct(F.lit(k).alias("licence"), F.lit(v).alias("text")) for k, v in notices.items()])).alias("notice")
    known = spark.range(1).select(given).select("notice.licence", F.array_distinct(_shingles(F.col("notice.text"))).alias("notice")).where(F.size("notice") > 0)
    found = known.collect()
    lengths = sorted({len(r["notice"]) for r in found})
    wanted = F.array(*[F.lit(x) for x in sorted({x for r in found for x in r["notice"]})])

    def similarity(n: int) -> float:
        window, shared = 2 * (n + SHINGLE_WORDS - 1) - SHINGLE_WORDS + 1, math.ceil(CONTAINED * n)
        return shared / (window + n - shared)

    count = math.ceil(math.log(1 - FOUND) / math.log(1 - min(map(similarity, lengths))))
    # A window that holds a notice holds one of its shingles, so texts without any are passed over at once.
    texts = documents.select("doc_id", _shingles(F.col("text")).alias("shingles")).where(F.arrays_overlap("shingles", wanted))

    def windows(n: int) -> Column:
        words = n + SHINGLE_WORDS - 1
        starts = F.sequence(F.lit(1), F.size("shingles"), F.lit(words))
        return F.transform(starts, lambda at: F.slice("shingles", at, 2 * words - SHINGLE_WORDS + 1))

    cut = F.filter(F.flatten(F.array(*[windows(n) for n in lengths])), lambda w: F.arrays_overlap(w, wanted))
    pieces = texts.select("doc_id", F.explode(F.array_distinct(cut)).alias("window"))
    near = pieces.select("doc_id", "window", F.explode(_bands(F.col("window"), count)).alias("key"))
    keys = known.select("licence", "notice", F.explode(_bands(F.col("notice"), count)).alias("key"))
    # The notices are a literal list, so their side of the join is as small as the list.
    met = near.join(F.broadcast(keys), "key").select("doc_id", "licence", (F.size(F.array_intersect("window", "notice")) / F.size("notice")).alias("containment"))
    return met.where(F.col("containment") >= CONTAINED).groupBy("doc_id", "licence").agg(F.max("containment").alias("containment"))


def documents_with_licences(spark, folder: str) -> DataFrame:
    """Which documents declare a licence, and which one."""
    return licence_notices(spark.read.parquet(f"{folder}/documents.parquet"))
