"""Finds licence phrases and notices in documents by diagonal voting.

Every run of three words in a document is joined by hash to the places where
licence texts have it. Places of one occurrence share a diagonal, the distance
between document and licence position. Votes are counted by diagonal, and
neighbouring diagonals merge where words were added or left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Phrases that count wherever their words stand in a row.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Openings and core clauses of common licences, found also when slightly changed.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files, to deal in the Software without restriction, including without limitation "
           "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    "apache-2": "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                "software distributed under the License is distributed on an AS IS BASIS",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
           "the following conditions are met: Redistributions of source code must retain the above copyright notice",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
           "Public License as published by the Free Software Foundation",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
             "was not distributed with this file, You can obtain one at",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "cc-by-nc": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
}

# Diagonals at most this many words apart belong to one occurrence of a notice.
DRIFT = 8
# Share of a notice's runs that an occurrence must have.
COVERAGE = 0.6

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Every ASCII character but digits and letters.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _runs(texts: DataFrame, *keep: str) -> DataFrame:
    """One row for each three words in a row: its place (from 0), hash and the words,
    A-Z lower-cased. ``texts`` has an array column ``words`` as ``split`` leaves it."""
    three = [F.col("word"), F.get("words", F.col("at") + 1), F.get("words", F.col("at") + 2)]
    return (
        texts.select(*keep, "words", F.posexplode("words").alias("at", "word"))
        .select(*keep, (F.col("at") - F.when(F.get("words", F.lit(0)) == "", 1).otherwise(0)).alias("place"),
                F.xxhash64(*[F.lower(w) for w in three]).alias("hash"), F.array(*three).alias("three"))
    )


def _plain(words) -> F.Column:
    return F.translate(F.array_join(words, " "), UPPER, LOWER)


def license_runs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """Hash and place of every run of the licence texts: a few hundred rows."""
    texts = [(label, text, True) for text, label in phrases.items()] + [(label, text, False) for label, text in notices.items()]
    rows = F.array(*[F.struct(F.lit(k).alias("template"), F.lit(a).alias("label"), F.lit(t).alias("text"), F.lit(p).alias("phrase")) for k, (a, t, p) in enumerate(texts)])
    table = spark.range(1).select(F.inline(rows)).withColumn("words", F.split("text", BETWEEN))
    runs = _runs(table, "template", "label", "phrase").where("three[2] is not null and three[2] != ''")
    return runs.select("template", "label", "phrase", F.col("place").alias("own_place"), "hash", _plain(F.col("three")).alias("own"),
                       F.count("*").over(Window.partitionBy("template")).alias("runs"))


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Licences named or quoted in each document, by DataFrame functions alone.

    Returns for each row the id column, ``n_words``, ``n_base`` (places of the
    phrases), ``first_word`` and ``last_word`` (their smallest and largest start,
    else null), ``base_labels``, ``labels`` (also of notices; both distinct,
    sorted and comma-joined) and ``score``, the largest share of a phrase or notice
    found. Phrases need at least three words. Null and empty texts have no words.
    Rows that repeat an id and text get equal results. Other columns are left out.
    """
    body = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(body).alias("version"), F.split(body, BETWEEN).alias("words"))
    found = (
        _runs(texts, "id", "version")
        .join(F.broadcast(license_runs(docs.sparkSession, phrases, notices)), "hash")
        .where(_plain(F.col("three")) == F.col("own"))
    )
    template = ["id", "version", "template", "label", "phrase", "runs"]
    votes = found.groupBy(*template, (F.col("place") - F.col("own_place")).alias("diagonal")).agg(F.collect_set("own_place").alias("places"))
    by_diagonal = Window.partitionBy("id", "version", "template").orderBy("diagonal")
    new = F.col("phrase") | (F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_diagonal), F.lit(DRIFT + 1)) > DRIFT)
    spans = (
        votes.withColumn("new", new.cast("int")).withColumn("span", F.sum("new").over(by_diagonal))
        .groupBy(*template, "span")
        .agg(F.min("diagonal").alias("start"), F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("votes"))
        .withColumn("share", F.col("votes") / F.col("runs"))
        .where(F.col("share") >= F.when(F.col("phrase"), 1.0).otherwise(COVERAGE))
    )
    base = F.col("phrase")
    labels = spans.groupBy("id", "version").agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("share").alias("score"),
    )
    counted = texts.select("id", "version", F.size(F.array_remove("words", "")).cast("long").alias("n_words"))
    joined = counted.alias("a").join(labels.alias("b"), F.col("a.id").eqNullSafe(F.col("b.id")) & (F.col("a.version") == F.col("b.version")), "left")
    return joined.select(
        F.col("a.id").alias(id_col), "n_words", F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"),
        F.col("first_word").cast("long"), F.col("last_word").cast("long"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
