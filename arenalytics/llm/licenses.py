"""License scan by diagonal voting.

Texts are cut into rolling windows of two and of four words.  A join with the
window hashes of known license phrases and notices gives hits; a hit at word
``p`` of a document and word ``t`` of a template votes for the diagonal
``p - t``.  A phrase stands where one diagonal has all its votes.  A notice may
have words added or left out, which moves the rest to a neighbouring diagonal,
so neighbouring diagonals are merged and the notice is accepted when enough of
its windows are there.  Two independent hashes, 96 bits together, must agree for a hit.

Cases: a NULL or empty text has no words and no labels; repeated rows of one
id give one result row; other columns are ignored.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Template(NamedTuple):
    label: str
    words: str
    base: bool = False


# Phrases that name a license, and opening sentences of well-known notices.
TEMPLATES = [
    Template("mit", "mit license", base=True),
    Template("apache", "apache license", base=True),
    Template("gpl", "general public license", base=True),
    Template("bsd", "bsd license"),
    Template("mpl", "mozilla public license"),
    Template("cc", "licensed under cc by"),
    Template("cc", "creative commons attribution"),
    Template("unlicense", "released into the public domain"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
                    "and associated documentation files to deal in the software without restriction"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                    "provided that the following conditions are met"),
    Template("apache", "you may not use this file except in compliance with the license you may obtain a copy of "
                       "the license at http www apache org licenses"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the "
                    "gnu general public license as published by the free software foundation"),
]

PHRASE_WINDOW = 2
NOTICE_WINDOW = 4
NOTICE_WORDS = 8  # templates of at least this many words are notices
MIN_NOTICE_SHARE = 0.5  # of a notice's windows
MAX_DIAGONAL_STEP = 3  # words added or left out at one place of a notice


def _template_windows(spark: SparkSession, templates: list[Template]) -> DataFrame:
    """One row per window of each template; the table is as small as the list."""
    rows = []
    for number, template in enumerate(templates):
        words = template.words.split()
        k = NOTICE_WINDOW if len(words) >= NOTICE_WORDS else PHRASE_WINDOW
        count = len(words) - k + 1
        rows += [(number, template.label, template.base, k, count, t, words[t : t + k]) for t in range(count)]
    schema = "template int, label string, base boolean, k int, n_windows int, t int, expected array<string>"
    table = spark.createDataFrame(rows, schema)
    hashed = F.when(F.col("k") == PHRASE_WINDOW, _hash(F.col("expected"), 0, PHRASE_WINDOW)).otherwise(
        _hash(F.col("expected"), 0, NOTICE_WINDOW)
    )
    return table.select("*", hashed.alias("window")).select("*", "window.*").drop("window", "expected")


def _hash(words: Column, start: Column | int, k: int) -> Column:
    """Two hashes of ``k`` words: one to find equal windows, one to confirm them."""
    window = [F.get(words, F.lit(start) + j) for j in range(k)]
    return F.struct(F.xxhash64(F.lit(k), *window).alias("gram"), F.hash(*window).alias("check"))


def _windows(words: Column, n: Column, k: int) -> Column:
    """Hashes of all rolling windows of ``k`` words, in order."""
    starts = F.sequence(F.lit(0), n - k)
    return F.when(n >= k, F.transform(starts, lambda i: _hash(words, i, k))).otherwise(F.array().cast("array<struct<gram: bigint, check: int>>"))


def scan_licenses(
    docs: DataFrame, templates: list[Template] = TEMPLATES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """License phrases and notices found in each document.

    Returns ``id_col``, ``n_words``, ``n_base`` (places of base phrases),
    ``first_word`` and ``last_word`` (first and last such place), ``base_labels``,
    ``labels`` and ``score`` (largest share of a template found, 0 to 1).
    """
    spark = docs.sparkSession
    # An entry that every document hits keeps documents without a license, and
    # carries their word counts, through the same join and shuffle.
    known = _template_windows(spark, templates).unionByName(
        spark.createDataFrame([(-1, None, False, 0, 1, 0, 0, 0)],
                              "template int, label string, base boolean, k int, n_windows int, t int, gram long, check int")
    )
    marker = F.struct(F.lit(0).cast("long").alias("gram"), F.lit(0).alias("check"))
    lower = F.translate(F.coalesce(text_col, F.lit("")), ascii_uppercase, ascii_lowercase)
    words = F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))
    texts = docs.select(F.col(id_col).alias("id"), words.alias("words")).withColumn("n_words", F.size("words"))
    n = F.col("n_words")
    grams = F.concat(
        F.array(marker),
        _windows(F.col("words"), n, PHRASE_WINDOW),
        _windows(F.col("words"), n, NOTICE_WINDOW),
    )
    # A row carries the hashes of its own few words, so a long document costs no more than its words.
    all_windows = texts.select("id", "n_words", F.posexplode(grams).alias("at", "window")).select("id", "n_words", "at", "window.*")
    hits = all_windows.join(F.broadcast(known), ["gram", "check"])
    p = F.when(F.col("k") == NOTICE_WINDOW, F.col("at") - 1 - F.greatest(n - PHRASE_WINDOW + 1, F.lit(0))).otherwise(
        F.col("at") - 1
    )
    votes = (
        hits.withColumn("p", p)
        .select("id", "n_words", "template", "label", "base", "k", "n_windows", "t", "p", (F.col("p") - F.col("t")).alias("diagonal"))
        .repartition("id")
    )

    # All later steps group by id and more, so this one shuffle serves them.
    diagonals = votes.groupBy("id", "template", "diagonal").agg(
        F.max("n_words").alias("n_words"),
        F.first("label").alias("label"),
        F.first("base").alias("base"),
        F.first("n_windows").alias("n_windows"),
        F.max("k").alias("k"),
        F.collect_set("t").alias("seen"),
        F.min("p").alias("start"),
    )
    in_order = Window.partitionBy("id", "template").orderBy("diagonal")
    step = F.col("diagonal") - F.lag("diagonal").over(in_order)
    reach = F.when(F.col("k") == NOTICE_WINDOW, MAX_DIAGONAL_STEP).otherwise(0)
    fresh = F.when(step <= reach, 0).otherwise(1)
    spans = (
        diagonals.withColumn("fresh", fresh)
        .withColumn("span", F.sum("fresh").over(in_order))
        .groupBy("id", "template", "span")
        .agg(
            F.max("n_words").alias("n_words"),
            F.first("label").alias("label"),
            F.first("base").alias("base"),
            F.max("k").alias("k"),
            F.min("start").alias("start"),
            (F.size(F.array_distinct(F.flatten(F.collect_list("seen")))) / F.first("n_windows")).alias("share"),
        )
    )
    needed = F.when(F.col("k") == NOTICE_WINDOW, MIN_NOTICE_SHARE).otherwise(1.0)
    real = (F.col("template") >= 0) & (F.col("share") >= needed)
    phrase = real & F.col("base")

    def joined(condition: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")

    return spans.groupBy(F.col("id").alias(id_col)).agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.count(F.when(phrase, 1)).alias("n_base"),
        F.min(F.when(phrase, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).cast("long").alias("last_word"),
        joined(phrase).alias("base_labels"),
        joined(real).alias("labels"),
        F.coalesce(F.max(F.when(real, F.col("share"))), F.lit(0.0)).alias("score"),
    )
