"""License notices in documents: exact phrases, and blocks of words that nearly contain a known notice.

A block is a run of words of one document, wherever its lines break, that is no longer than a notice with a
fifth of other words between its own (for a containment of 0.8).  Texts are cut into overlapping stretches, so
that every block lies whole in one of them, and stretches and notices are compared as sets of words first.
Words are ordered by how many stretches of the corpus hold them, rarest first.  A stretch with a block that holds
at least ``containment`` of a notice's words must hold one of the first few in that order (the notice's prefix),
have enough notice words at all (length), and still have enough of them from the shared word on (position).
Only in stretches that pass are the blocks themselves compared.

Licenses with nearly the same notice differ in their name or version.  A block must hold those of its notice, and
ends before a word that would make it another license's.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from detectframe.llm.columns import as_rows, bound
from detectframe.llm.storage import saved

# A word: digits, ASCII letters and everything beyond ASCII.
TOKEN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Notices by label, as far as their wording is fixed.
NOTICES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "cc-by-4.0": "Licensed under CC BY 4.0",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "cc-by-sa-4.0": "Licensed under CC BY-SA 4.0",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3",
    "mit-notice": "Released under the MIT License",
    "mit-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "reserved": "All rights reserved. No part of this publication may be reproduced",
}

# What tells a notice from its relatives, by label: words that a block must hold side by side, words of which it must
# hold one, and words that it can't hold.
MARKS = {
    "apache-2.0": ("apache", "2 v2", ""),
    "cc-by-4.0": ("cc by", "4 v4", "nc nd sa"),
    "cc-by-nc-4.0": ("cc by nc", "4 v4", "nd sa"),
    "cc-by-sa-4.0": ("cc by sa", "4 v4", "nc nd"),
    "gpl-3.0": ("gnu general", "3 v3", ""),
    "mit-notice": ("mit", "", ""),
    "mpl-2.0": ("mozilla", "2 v2", ""),
}


def tokens(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0)), F.lower)


def phrase_places(text: Column, phrases: Mapping[str, str]) -> Column:
    """Array of (label, place) for each place, counted in words, where a phrase's words stand in a row."""
    def places_of(held: Column, phrase: list[str], label: str) -> Column:
        starts = lambda w, i: (w == phrase[0]) & (F.slice(held, i + 1, F.lit(len(phrase))) == F.array(*map(F.lit, phrase)))
        marked = F.transform(held, lambda w, i: F.when(starts(w, i), F.struct(F.lit(label).alias("label"), i.cast("long").alias("place"))))
        return F.filter(marked, lambda x: x.isNotNull())

    def places(held: Column) -> Column:
        return F.concat(*[places_of(held, phrase.split(), label) for phrase, label in phrases.items()])

    # Most texts hold no phrase: one regular expression tells, before any word is cut out.
    gap = TOKEN.replace("[^", "[").removesuffix("+") + "+"
    likely = text.rlike("(?i)" + "|".join(gap.join(p.split()) for p in phrases))
    return F.when(likely, bound(tokens(text), places)).otherwise(F.array().cast("array<struct<label:string,place:bigint>>"))


def best_block(stretch: Column, notice: Column, span: Column, need: Column, name: Column, versions: Column, barred: Column) -> Column:
    """Most of a notice's words that one block of at most ``span`` words in a stretch holds; 0 if no block has ``need`` of them and its marks."""
    def up_to_bar(block: Column) -> Column:
        bar = F.array_min(F.transform(barred, lambda w: F.nullif(F.array_position(block, w), F.lit(0))))
        return F.slice(block, F.lit(1), F.coalesce(bar - 1, span).cast("int"))

    def held(block: Column) -> Column:
        n_held = F.size(F.array_intersect(block, notice))
        named = (F.size(name) == 0) | F.exists(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(block))), lambda i: F.slice(block, i, F.size(name)) == name)
        dated = (F.size(versions) == 0) | (F.size(F.array_intersect(block, versions)) > 0)
        return F.when(n_held < need, 0).when(named & dated, n_held).otherwise(0)

    return F.array_max(F.transform(F.sequence(F.lit(1), F.size(stretch)), lambda i: bound(bound(F.slice(stretch, i, span), up_to_bar), held)))


def notice_matches(rows: DataFrame, notices: Mapping[str, str], containment: float, marks: Mapping[str, tuple[str, str, str]]) -> DataFrame:
    """(doc_id, text_key, label, share) for texts with a block that holds at least ``containment`` of a notice's words."""
    spark = rows.sparkSession
    marked = [(label, notice, *(m.split() for m in marks.get(label, ("", "", "")))) for label, notice in notices.items()]
    stored = (spark.createDataFrame(marked, "label string, notice string, name array<string>, versions array<string>, barred array<string>")
              .select("label", "name", "versions", "barred", F.array_distinct(tokens(F.col("notice"))).alias("notice_words"),
                      F.ceil(F.size(tokens(F.col("notice"))) / F.lit(containment) - 1e-9).cast("int").alias("span"))
              .withColumn("need", F.ceil(F.lit(containment) * F.size("notice_words") - 1e-9).cast("int")))
    given = stored.collect()        # the notices, not the corpus
    known = sorted({w for r in given for w in [*r.notice_words, *r.name, *r.versions, *r.barred]})
    least, longest = min((r.need for r in given), default=1), max((r.span for r in given), default=1)
    # Other words only keep their places.
    placed = F.transform(tokens(F.col("row.text")), lambda w: F.when(w.isin(known), w))
    cuts = lambda held: F.transform(F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor((F.size(held) - 1) / longest) - 1).cast("int")),
                                    lambda k: F.slice(held, k * longest + 1, F.lit(2 * longest)))
    stretches = saved(
        rows.where("row.text IS NOT NULL")
        .select("row.doc_id", F.xxhash64("row.text").alias("text_key"), F.explode(bound(placed, cuts)).alias("stretch"))
        .withColumn("held", F.array_distinct(F.array_compact("stretch"))).where(F.size("held") >= least), "license-stretches")
    frequency = stretches.select(F.explode("held").alias("word")).groupBy("word").agg(F.count("*").alias("n_stretches"))
    words = stored.select("label", "need", F.size("notice_words").alias("size"), F.explode("notice_words").alias("word"))
    rarest = Window.partitionBy("label").orderBy(F.coalesce("n_stretches", F.lit(0)), "word")
    prefix = (words.join(frequency, "word", "left").withColumn("position", F.row_number().over(rarest) - 1)
              .where(F.col("position") <= F.col("size") - F.col("need")).select("label", "word", "position", "need", "size"))
    # Both tables below hold the notices given, a few rows each.
    shared = (stretches.withColumn("word", F.explode("held")).join(F.broadcast(prefix), "word")
              .where((F.size("held") >= F.col("need")) & (F.col("size") - F.col("position") >= F.col("need"))).drop("need", "size"))
    near = (shared.join(F.broadcast(stored), "label").where(F.size(F.array_intersect("held", "notice_words")) >= F.col("need"))
            .withColumn("n_held", best_block(F.col("stretch"), *map(F.col, ("notice_words", "span", "need", "name", "versions", "barred")))).where("n_held > 0"))
    return near.groupBy("doc_id", "text_key", "label").agg(F.max(F.col("n_held") / F.size("notice_words")).alias("share"))


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES,
                  containment: float = 0.8, marks: Mapping[str, tuple[str, str, str]] = MARKS) -> DataFrame:
    """License labels of every row of ``docs``: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``n_base`` counts all places of
    the phrases, ``first_word`` and ``last_word`` are the smallest and largest of them in words from 0.
    ``labels`` adds those of near notices; ``marks`` has what tells similar ones apart.  ``score`` is 1
    with a phrase, else the largest share of a notice that one block holds, or 0.  A null text is empty.  Equal
    rows get equal results.
    """
    rows = as_rows(docs)
    text = F.coalesce("row.text", F.lit(""))
    base = rows.select(F.col("row.doc_id").alias("doc_id"), F.xxhash64("row.text").alias("text_key"),
                       F.regexp_count(text, F.lit(TOKEN)).cast("long").alias("n_words"), phrase_places(text, phrases).alias("places"))
    near = (notice_matches(rows, notices, containment, marks).groupBy("doc_id", "text_key")
            .agg(F.collect_set("label").alias("near_labels"), F.max("share").alias("share"))
            .withColumnsRenamed({"doc_id": "of_id", "text_key": "of_key"}))
    joined = base.join(near, F.col("doc_id").eqNullSafe(F.col("of_id")) & F.col("text_key").eqNullSafe(F.col("of_key")), "left")
    found = F.array_distinct("places.label")
    place = F.col("places.place")
    return joined.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(place).alias("first_word"), F.array_max(place).alias("last_word"),
        F.array_join(F.sort_array(found), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(found, F.coalesce("near_labels", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def document_licenses(spark, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
