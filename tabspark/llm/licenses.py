"""License scan by diagonal voting.

The words of every text are compared with license templates through word 3-grams.  A 3-gram at
word ``p`` of a text that stands at word ``q`` of a template is a vote for diagonal ``p - q``: the
place where the whole template would start.  A phrase stands at a place exactly if all its 3-grams
vote for that diagonal.  Longer notices may have words added or left out, which moves the rest to a
neighbouring diagonal, so their neighbouring diagonals are merged before the votes are weighed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabspark.session import table_path

#: Phrases that name a license wherever they stand, word for word.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Passages of license notices, found also with some words changed.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "you may not use this file except in compliance with the license": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under the gnu general public license": "gpl",
    "under the terms of the gnu general public license as published by the free software foundation": "gpl",
    "under the terms of the gnu lesser general public license": "lgpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl-2",
    "licensed under a creative commons attribution noncommercial license": "cc-by-nc",
    "licensed under a creative commons attribution license": "cc-by",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

#: Share of a notice's 3-grams that must be found together.
MIN_COVERAGE = 0.8
#: Diagonals of one notice that are at most so many words apart are merged.
MAX_SHIFT = 3


def words(text: Column) -> Column:
    """Lower-case words: runs of ASCII letters and digits and of all other characters beyond ASCII.

    Only A-Z matter for lower case.  The Kelvin sign is the one other character whose lower-case
    form is an ASCII letter, so it is put out of the way first.
    """
    lower = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("Å")))
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _grams(rows: DataFrame) -> DataFrame:
    """Each word position ``at`` of ``rows`` (with an array ``words``) and its 3-gram; ``at`` is 0 without words."""
    at = rows.select("*", F.posexplode_outer("words").alias("at", "w0"))
    w1, w2 = F.get("words", F.col("at") + 1), F.get("words", F.col("at") + 2)
    return at.select("*", w1.alias("w1"), w2.alias("w2"), F.xxhash64("w0", w1, w2).alias("gram"))


def _templates(spark: SparkSession) -> DataFrame:
    listed = [F.struct(F.lit(text).alias("text"), F.lit(label).alias("label"), F.lit(exact).alias("exact"))
              for source, exact in ((PHRASES, True), (NOTICES, False)) for text, label in source.items()]
    rows = spark.range(1).select(F.inline(F.array(*listed))).withColumn("words", words(F.col("text")))
    return _grams(rows).where("w2 IS NOT NULL").select(
        "gram", F.col("at").alias("template_at"), F.col("text").alias("template"), "label", "exact",
        (F.size("words") - 2).alias("grams"), F.col("w0").alias("t0"), F.col("w1").alias("t1"), F.col("w2").alias("t2"))


def license_spans(docs: DataFrame) -> DataFrame:
    """Every place where a license template stands in a text.

    Returns ``row`` (a number for each row of ``docs``), ``doc_id``, ``n_words``, ``template``, ``label``,
    ``exact``, ``first`` and ``last`` (the span's first and last word, from 0) and ``coverage``; a text
    without any has one row with a null template.  Rows that repeat a doc_id or have none are read each
    for itself; null texts have no words.  Columns other than doc_id and text are ignored.
    """
    # The templates above are the whole broadcast side, so its size is fixed.
    templates = F.broadcast(_templates(docs.sparkSession))
    grams = _grams(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words(F.col("text")).alias("words")))
    # A shared hash is a vote only if the words are the same.  The row at 0 stays for its document.
    vote = F.col("w0").eqNullSafe(F.col("t0")) & F.col("w1").eqNullSafe(F.col("t1")) & F.col("w2").eqNullSafe(F.col("t2"))
    votes = (grams.join(templates, "gram", "left").withColumn("vote", vote)
             .where("vote OR coalesce(at, 0) = 0")
             .withColumns({c: F.when(F.col("vote"), F.col(c)) for c in ("template", "label", "exact", "grams")})
             .groupBy("row", "doc_id", F.size("words").alias("n_words"), "template", "label", "exact", "grams",
                      (F.col("at") - F.col("template_at")).alias("diagonal"))
             .agg(F.count("template").alias("votes"), F.min("at").alias("first"), (F.max("at") + 2).alias("last")))
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.when(F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(along) > MAX_SHIFT), 1).otherwise(0)
    return (votes.withColumn("apart", apart).withColumn("cluster", F.sum("apart").over(along))
            .groupBy("row", "doc_id", "template", "label", "exact", "grams", "cluster")
            .agg(F.max("n_words").alias("n_words"), F.sum("votes").alias("votes"), F.min("first").alias("first"),
                 F.max("last").alias("last"))
            .withColumn("coverage", F.when(F.col("votes") > F.col("grams"), 1.0).otherwise(F.col("votes") / F.col("grams")))
            # A phrase needs all its words; a notice most of them, in a span of about its own length.
            .withColumn("found", F.when(F.col("exact"), F.col("votes") == F.col("grams"))
                        .otherwise((F.col("coverage") >= MIN_COVERAGE)
                                   & (F.col("last") - F.col("first") < 1.5 * (F.col("grams") + 2))))
            .select("row", "doc_id", "n_words", "template", "label", "exact", "first", "last", "coverage", "found"))


def name_licenses(docs: DataFrame) -> DataFrame:
    """Licenses named in each of ``docs``: where, which, and how surely; one row per row.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the fixed phrases; ``labels``
    has those of longer notices too; ``score`` is the best share of a template that was found.
    """
    spans = license_spans(docs)
    found, base = F.col("found"), F.col("found") & F.col("exact")

    def joined(which: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(F.when(which, F.col("label")))), ",")

    return spans.groupBy("row", "doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"), F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("first"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("first"))).cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(found).alias("labels"),
        F.coalesce(F.max("coverage"), F.lit(0.0)).alias("score")).drop("row")


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named in each corpus document."""
    return name_licenses(spark.read.parquet(table_path(data_dir, "documents")))
