"""Finding license notices in texts by diagonal voting.

All pairs of neighbouring words of a text are hashed and joined to the positions
where license templates have the same pair.  The difference of both positions is
a diagonal; a notice shows as many votes for one diagonal, or for neighbouring
ones where words were added or left out.  Merged diagonals count as a notice if
their votes cover enough of the template and their span is not much longer.

Short phrases that name a license are templates too, of which every word must
match.  All of it is DataFrame functions.

Defined results: null and empty texts have no words and no labels; a document's
labels are distinct and sorted; repeated rows are scanned each on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Phrases that name a license wherever they stand, and their labels.
PHRASES = [
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
]
#: Wording of common license notices, and the labels they give.
NOTICES = [
    ("licensed under the apache license version 2 0", "apache-2.0"),
    ("you may not use this file except in compliance with the license you may obtain a copy of the license at",
     "apache-2.0"),
    ("licensed under the gnu general public license version 3", "gpl-3.0"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general "
     "public license as published by the free software foundation", "gpl"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files to deal in the software without restriction", "mit"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that "
     "the following conditions are met", "bsd"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("this work is licensed under a creative commons attribution 4 0 international license", "cc-by"),
]
#: Merged diagonals lie at most so many words apart.
SLACK = 3
#: A notice has this share of the template's pairs, within a span of at most so
#: many times the template's length.
MIN_COVER = 0.7
MAX_STRETCH = 1.5

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _templates(spark: SparkSession) -> tuple[DataFrame, list[int]]:
    """(pair, place, template, label, phrase, pairs), and all hashes of pairs."""
    texts = [(i, text, label, i < len(PHRASES)) for i, (text, label) in enumerate(PHRASES + NOTICES)]
    words = F.split("text", " ")
    rows = (spark.createDataFrame(texts, "template int, text string, label string, phrase boolean")
            .select("template", "label", "phrase", (F.size(words) - 1).alias("pairs"),
                    F.posexplode(_pairs(words)).alias("place", "pair")).filter("place < pairs"))
    return F.broadcast(rows), [r["pair"] for r in rows.select("pair").distinct().collect()]


def _pairs(words: Column) -> Column:
    """A hash of each word and its successor; the last word has none."""
    both = F.arrays_zip(words.alias("a"), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))).alias("b"))
    return F.transform(both, lambda p: F.xxhash64(p["a"], p["b"]))


def license_scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every document's license phrases and notices."""
    templates, known = _templates(docs.sparkSession)
    words = docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                        F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD), F.lit(0)).alias("words"))
    pairs = words.select("doc_id", "row", F.size("words").cast("long").alias("n_words"), _pairs(F.col("words")).alias("pairs"))
    at = F.filter(F.transform("pairs", lambda p, i: F.when(p.isin(known), F.struct(i.alias("at"), p.alias("pair")))),
                  lambda hit: hit.isNotNull())
    hits = (pairs.select("doc_id", "row", "n_words", F.explode_outer(at).alias("hit"))
            .select("doc_id", "row", "n_words", "hit.at", "hit.pair").join(templates.withColumnRenamed("pairs", "size"),
                                                                         "pair", "left"))
    votes = (hits.groupBy("row", "template", (F.col("at") - F.col("place")).alias("diagonal"))
             .agg(*(F.first(c).alias(c) for c in ("doc_id", "n_words", "label", "phrase", "size")),
                  F.count("place").alias("votes"), F.min("at").alias("first"), F.max("at").alias("last")))
    # A lone vote for a long template is chance; its row stays for its document.
    strong = F.col("votes") >= F.least(F.lit(2), F.col("size"))
    by_diagonal = Window.partitionBy("row", "template").orderBy("diagonal")
    before = F.last(F.when(strong, F.col("diagonal")), ignorenulls=True).over(
        by_diagonal.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("diagonal") - before > F.when(F.col("phrase"), 0).otherwise(SLACK), F.lit(True))
    spans = (votes.withColumn("strong", F.coalesce(strong, F.lit(False)))
             .withColumn("apart", (apart & F.col("strong")).cast("int"))
             .withColumn("span", F.sum("apart").over(by_diagonal))
             .groupBy("row", "template", "span")
             .agg(*(F.first(c).alias(c) for c in ("doc_id", "n_words", "label", "phrase", "size")),
                  F.sum(F.when(F.col("strong"), F.col("votes"))).alias("votes"),
                  F.min(F.when(F.col("strong"), F.col("diagonal"))).alias("start"),
                  F.min(F.when(F.col("strong"), F.col("first"))).alias("first"),
                  F.max(F.when(F.col("strong"), F.col("last"))).alias("last")))
    cover = F.least(F.col("votes") / F.col("size"), F.lit(1.0))
    stretch = (F.col("last") - F.col("first") + 1) / F.col("size")
    found = F.when(F.col("phrase"), F.col("votes") == F.col("size")).otherwise(
        (cover >= MIN_COVER) & (stretch <= MAX_STRETCH))
    base = F.col("phrase") & found
    joined = lambda labels: F.array_join(F.sort_array(F.collect_set(labels)), ",")
    return (spans.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        joined(F.when(base, F.col("label"))).alias("base_labels"), joined(F.when(found, F.col("label"))).alias("labels"),
        F.coalesce(F.max(F.when(found, cover)), F.lit(0.0)).alias("score")).drop("row"))
