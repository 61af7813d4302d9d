"""Find license phrases and notices in texts by voting on diagonals.

Every run of three words is hashed and joined to the places where the same run
stands in a template.  A copy of a template puts all its matches on one diagonal (place in the
text minus place in the template).  Matches are counted per diagonal, diagonals
that lie close together are merged, because an added or missing word moves the rest by one, and a
span counts if enough of the template's words are covered, those that tell it from other licenses among them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.storage import content_keys, stored

RUN = 3
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # in lower-cased text
ANY_CASE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Phrases that name a license; they must stand word for word.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Sentences of common license notices; small changes are allowed.
NOTICES = {
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu general public license as published by the free software foundation either version 2 of the license": "gpl-2",
    "gnu general public license as published by the free software foundation either version 3 of the license": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license version 2 0": "mpl-2",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files to deal in the software without restriction": "mit",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at "
    "http www apache org licenses license 2 0": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met": "bsd",
    "this work is licensed under a creative commons attribution noncommercial": "cc-by-nc",
    "this work is licensed under a creative commons attribution non commercial": "cc-by-nc",
    "this work is licensed under a creative commons attribution noderivs noncommercial": "cc-by-nc",
    "this work is licensed under a creative commons attribution sharealike noncommercial": "cc-by-nc",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

# Words that tell a license from its neighbours: a notice that has one is only found with it.
DECIDING = {"2", "3", "lesser", "library", "affero", "mozilla", "apache", "noncommercial", "non", "commercial", "unencumbered"}

# Runs of other licenses, and the run of a notice in whose place they stand: such a text is not that notice.
RIVALS = {
    "lesser general public": "gnu general public",
    "library general public": "gnu general public",
    "affero general public": "gnu general public",
    "deal with the": "deal in the",
}


def template_runs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per run of three words of every template, and per rival run: a few hundred rows, fixed by the tables."""
    rows = []
    for exact, table in ((True, phrases), (False, notices)):
        for text, label in table.items():
            words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
            deciding = [] if exact else [j for j, w in enumerate(words) if w in DECIDING]
            runs = [(j, " ".join(words[j:j + RUN])) for j in range(len(words) - RUN + 1)]
            rows += [(text, label, exact, len(words), deciding, j, run, False) for j, run in runs]
            rows += [(text, label, exact, len(words), deciding, j, rival, True) for j, run in runs for rival, own in RIVALS.items() if own == run and not exact]
    frame = spark.createDataFrame(rows, "template string, label string, exact boolean, n_template int, deciding array<int>, at int, run string, rival boolean")
    return frame.select("*", F.xxhash64(*[F.split("run", " ")[k] for k in range(RUN)]).alias("run_hash"))


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  max_shift: int = 3, least_cover: float = 0.8) -> DataFrame:
    """Verified spans: content keys of (``doc_id``, ``text``), ``template``, ``label``, ``exact``, ``first_word``, ``cover``.

    Texts that are NULL, empty or under three words have none.  Repeated rows share their spans.
    ``cover`` is the share of the template's words found in the span; phrases need all of them in place, notices every deciding word.
    """
    words = F.split(F.translate("text", UPPER, LOWER), NOT_WORD)
    runs = F.broadcast(template_runs(docs.sparkSession, phrases, notices))
    key, key2 = content_keys("doc_id", "text")
    text_runs = (
        docs.filter("text IS NOT NULL").select(key.alias("key"), key2.alias("key2"), words.alias("words"))
        # Only the first and the last element can be empty.
        .select("key", "key2", "words", F.when(F.col("words")[0] == "", 1).otherwise(0).alias("skipped"), F.posexplode("words").alias("at_word", "w0"))
        .withColumn("w1", F.get("words", F.col("at_word") + 1)).withColumn("w2", F.get("words", F.col("at_word") + 2))
        .select("key", "key2", (F.col("at_word") - F.col("skipped")).alias("at_word"), F.xxhash64("w0", "w1", "w2").alias("run_hash"),
                "w0", "w1", "w2")
    )
    votes = (
        text_runs.join(runs, "run_hash").filter(F.concat_ws(" ", "w0", "w1", "w2") == F.col("run"))
        .withColumn("diagonal", F.col("at_word") - F.col("at"))
        .groupBy("key", "key2", "template", "label", "exact", "n_template", "deciding", "diagonal")
        .agg(F.collect_set(F.when(~F.col("rival"), F.col("at"))).alias("places"), F.min("at_word").alias("first_word"), F.max("rival").alias("rival"))
    )
    near = Window.partitionBy("key", "key2", "template").orderBy("diagonal")
    shift = F.when(F.col("exact"), F.lit(0)).otherwise(max_shift)
    new = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(near) > shift).cast("int"), F.lit(0))
    covered = F.array_distinct(F.flatten(F.transform(F.flatten("places"), lambda j: F.sequence(j, j + RUN - 1))))
    spans = (
        votes.withColumn("new", new).withColumn("span", F.sum("new").over(near))
        .groupBy("key", "key2", "template", "label", "exact", "n_template", "deciding", "span")
        .agg(F.collect_list("places").alias("places"), F.min("first_word").alias("first_word"), F.max("rival").alias("rival"))
        .withColumn("covered", covered).withColumn("cover", F.size("covered") / F.col("n_template"))
        .filter(~F.col("rival") & (F.size(F.array_except("deciding", "covered")) == 0))
    )
    enough = F.when(F.col("exact"), F.lit(1.0)).otherwise(least_cover)
    return spans.filter(F.col("cover") >= enough).select("key", "key2", "template", "label", "exact", "first_word", "cover")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: its word count, places of license phrases, labels and a score.

    ``score`` is the best template cover in the text, 0 if nothing was found.  A NULL text counts as empty.
    """
    spans = find_licenses(docs)
    base = F.col("exact")
    labels = lambda kept: F.array_join(F.array_sort(F.collect_set(F.when(kept, F.col("label")))), ",")
    found = stored(spans.groupBy("key", "key2").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("first_word"))).alias("first_word"),
        F.max(F.when(base, F.col("first_word"))).alias("last_word"), labels(base).alias("base_labels"),
        labels(F.lit(True)).alias("labels"), F.max("cover").alias("score")), "license-spans")
    key, key2 = content_keys("doc_id", "text")
    n_words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(ANY_CASE_WORD))
    return (
        docs.select("doc_id", n_words.cast("long").alias("n_words"), key.alias("key"), key2.alias("key2"))
        .join(found, ["key", "key2"], "left")
        .select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), F.col("first_word").cast("long").alias("first_word"),
                F.col("last_word").cast("long").alias("last_word"), F.coalesce("base_labels", F.lit("")).alias("base_labels"),
                F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))
    )
