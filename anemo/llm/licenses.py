"""Licence notices in documents, by a trained paragraph classifier.

A sparse logistic regression over the words and word pairs of licence notices tells the
licence families, notices of other licences and ordinary text apart. It learns from notices
in their usual wording, alone, next to each other and next to ordinary paragraphs of the
corpus. Its chance that a paragraph is a notice is calibrated on examples it did not learn
from. The families that it finds likely count when the wording of their notices confirms
them; a notice without such a family is ``unknown``.

Only paragraphs with a word that the model weighs reach it; to the model all others look
like an empty one.

Each line is a paragraph, and so are the lines together over which a sentence is wrapped.

Everything runs as Spark expressions and Spark ML stages inside the JVM.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anemo.llm.line_dedup import lines_of
from anemo.llm.text import whole
from anemo.session import saved

#: Usual wordings of the notices of each licence family.
NOTICES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license.",
    ],
    "bsd-3-clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "This software is released under the BSD 3-Clause License.",
    ],
    "cc-by-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc-by-nc-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "gpl-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License, version 3.",
    ],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "reserved": ["All rights reserved.", "Copyright by the authors. All rights reserved."],
}
#: Notices of other licences, most of them relatives of the ones above.
OTHER_NOTICES = [
    "Licensed under the Apache License, Version 1.1.",
    "This software is released under the BSD 2-Clause License.",
    "Licensed under CC BY-SA 4.0.",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "This work is licensed under the GNU General Public License, version 2.",
    "This library is licensed under the GNU Lesser General Public License, version 2.1.",
    "This program is made available under the terms of the Eclipse Public License 2.0.",
    "Released under the ISC License.",
    "Distributed under the Boost Software License, Version 1.0.",
]
FAMILIES = sorted(NOTICES)
#: Classes of the model after the families.
OTHER, ORDINARY = len(FAMILIES), len(FAMILIES) + 1
#: Documents whose paragraphs the model learns ordinary text from, and how many of these
#: paragraphs it takes, at most.
SAMPLE_DOCUMENTS, SAMPLE = 500, 4_000
#: Words in more than this part of the ordinary paragraphs are no features.
COMMON = 0.01
#: Least chance of a family that the model names; two licences in a paragraph share theirs.
NAMED = 0.1
#: Part of a notice's word pairs that must occur in a paragraph to confirm its family.
CONFIRMED = 0.75
#: Words that tell a family from its relatives, such as its name with the version or the
#: number of clauses. All phrases of one group must occur besides.
TELLING = {
    "apache-2.0": [("apache license version 2 0",), ("apache 2 0",), ("apache license 2 0",)],
    "bsd-3-clause": [("bsd 3 clause",)],
    "cc-by-4.0": [("cc by 4 0",), ("creative commons attribution 4 0",)],
    "cc-by-nc-4.0": [("cc by nc 4 0",), ("creative commons attribution noncommercial 4 0",)],
    "gpl-3.0": [("gnu general public license", "version 3")],
    "mit": [("mit license",), ("permission is hereby granted free of charge", "software and associated documentation files")],
    "mpl-2.0": [("mozilla public license v 2 0",), ("mozilla public license version 2 0",)],
    "reserved": [("all rights reserved",)],
}

#: The clause that only the longer BSD text has. It stands in a later paragraph than the
#: first sentence, which both texts share.
THIRD_CLAUSE = r"(?i)neither\W+the\W+names?\W+of"
BSD_START = "redistribution and use in source and binary forms"
#: Line ends at which no sentence goes on: after its last mark, but not after "v.", and at
#: an empty line.
SENTENCE_END = r"(?<=[.!?:;])(?<!\b[vV]\.)[ \t\r]*\n|\n(?=[ \t\r]*\n)"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _pairs(words: Column) -> Column:
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))


class Model(NamedTuple):
    """Features, their weights, and the calibration of the log-odds of being a notice."""

    words: list[str]
    features: CountVectorizerModel
    weights: LogisticRegressionModel
    slope: float
    shift: float

    def may_score(self, text: Column) -> Column:
        """Whether the text has any word that the model weighs."""
        return F.arrays_overlap(_words(text), F.array(*map(F.lit, self.words)))

    def transform(self, paragraphs: DataFrame) -> DataFrame:
        """Add words, classes (the chance of each) and chance (of being a notice)."""
        scored = self.weights.transform(self.features.transform(_with_terms(paragraphs)))
        odds = self.slope * _log_odds() + self.shift
        return scored.withColumn("classes", vector_to_array("probability")).withColumn("chance", 1 / (1 + F.exp(-odds)))


def _with_terms(paragraphs: DataFrame) -> DataFrame:
    words = paragraphs.withColumn("words", _words(F.col("paragraph")))
    return words.withColumn("terms", F.concat("words", _pairs(F.col("words"))))


def _log_odds() -> Column:
    ordinary = F.least(F.greatest(F.get(vector_to_array("probability"), F.lit(ORDINARY)), F.lit(1e-9)), F.lit(1 - 1e-9))
    return F.log((1 - ordinary) / ordinary)


def _examples() -> list[tuple[float, str]]:
    """Notices with their class, alone and in twos of different families."""
    alone = [(float(i), text) for i, f in enumerate(FAMILIES) for text in NOTICES[f]]
    twos = [(label, f"{a} {b}") for i, a in alone for j, b in alone if i != j for label in (i, j)]
    return alone + [(float(OTHER), text) for text in OTHER_NOTICES] + twos


def _ordinary(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """A bounded sample of paragraphs without words that notices have. Documents are chosen
    by id, so no other text is moved."""
    clues = r"(?i)licen|copyright|rights reserved|redistribut|permission|permitted"
    chosen = docs.select(F.col(id_col).alias("id")).dropna().distinct().orderBy(F.xxhash64("id"), "id").limit(SAMPLE_DOCUMENTS)
    texts = docs.select(F.col(id_col).alias("id"), whole(text_col).alias("text")).join(F.broadcast(chosen), "id", "left_semi")
    paragraphs = texts.select(F.explode(lines_of("text")).alias("paragraph")).filter((F.trim("paragraph") != "") & ~F.col("paragraph").rlike(clues))
    order = F.xxhash64("paragraph")
    return paragraphs.orderBy(order, "paragraph").limit(SAMPLE).withColumn("half", F.pmod(F.xxhash64("paragraph", F.lit(1)), F.lit(2)))


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """Learn the model from the notices above and a sample of the documents' paragraphs."""
    spark = docs.sparkSession
    ordinary = saved(_ordinary(docs, id_col, text_col), "paragraphs")
    notices = _examples()
    plain = [re.findall(r"[^\W_]+", text.lower()) for _, text in notices]
    counts = ordinary.select(F.explode(F.array_distinct(_words(F.col("paragraph")))).alias("word")).filter(F.col("word").isin(sorted({w for p in plain for w in p})))
    most = max(1.0, COMMON * ordinary.count())
    common = {r["word"] for r in counts.groupBy("word").count().filter(F.col("count") > most).collect()}
    words = sorted({w for p in plain for w in p} - common)
    pairs = sorted({f"{a} {b}" for p in plain for a, b in zip(p, p[1:]) if not {a, b} <= common})
    features = CountVectorizerModel.from_vocabulary(words + pairs, "terms", "features").setBinary(True)

    table = spark.createDataFrame([(*e, n) for n, e in enumerate(notices)], "label double, notice string, number int")
    beside = ordinary.withColumn("number", F.pmod(F.xxhash64("paragraph", F.lit(2)), F.lit(len(notices))).cast("int")).join(F.broadcast(table), "number")
    both = table.select(F.col("notice").alias("paragraph"), "label", F.explode(F.array(F.lit(0), F.lit(1))).alias("half"))
    empty = spark.range(2).select(F.lit("").alias("paragraph"), F.lit(float(ORDINARY)).alias("label"), F.col("id").alias("half"))
    examples = both.unionByName(empty).unionByName(ordinary.withColumn("label", F.lit(float(ORDINARY)))).unionByName(
        beside.select(F.concat_ws(" ", "notice", "paragraph").alias("paragraph"), "label", "half")
    )
    ready = saved(features.transform(_with_terms(examples)).select("label", "features", "half").coalesce(4), "examples")
    weights = LogisticRegression(family="multinomial", maxIter=40, regParam=1e-4, elasticNetParam=0.5).fit(ready.filter("half = 0"))

    held = weights.transform(ready.filter("half = 1")).select((F.col("label") != ORDINARY).cast("double").alias("label"), _log_odds().alias("odds"))
    held = VectorAssembler(inputCols=["odds"], outputCol="features").transform(held)
    scale = LogisticRegression(maxIter=40, regParam=1e-3).fit(held)
    slope, shift = float(scale.coefficients[0]), float(scale.intercept)
    return Model(words, features, weights, slope, shift) if math.isfinite(shift) else Model(words, features, weights, 1.0, 0.0)


def _likeness(family: str) -> Column:
    """Largest part of a notice of the family, in word pairs, that the paragraph has."""
    pairs = _pairs(F.col("words"))
    parts = []
    for notice in NOTICES[family]:
        wanted = F.array_distinct(_pairs(_words(F.lit(notice))))
        parts.append(F.size(F.array_intersect(wanted, pairs)) / F.size(wanted))
    return reduce(F.greatest, parts) if len(parts) > 1 else parts[0]


def _told(family: str) -> Column:
    """Whether the paragraph has the words that tell the family from its relatives."""
    has = lambda phrase: F.contains(F.col("plain"), F.lit(f" {phrase} "))
    told = reduce(lambda a, b: a | b, [reduce(lambda a, b: a & b, map(has, group)) for group in TELLING[family]])
    return told | (F.col("third_clause") & has(BSD_START)) if family == "bsd-3-clause" else told


def _paragraphs(docs: DataFrame, model: Model, id_col: str, text_col: str) -> DataFrame:
    """Every line with words that the model weighs, and the lines of each wrapped sentence
    together:
    (id, third_clause, run, single, paragraph). A run is the lines of one sentence."""
    runs = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).rlike(THIRD_CLAUSE).alias("third_clause"), F.explode(F.split(whole(text_col), SENTENCE_END, -1)).alias("text")
    ).filter(model.may_score(F.col("text"))).withColumn("run", F.monotonically_increasing_id())
    lines = runs.withColumn("lines", F.filter(lines_of("text"), lambda line: F.trim(line) != ""))
    each = F.transform("lines", lambda line: F.struct(F.lit(True).alias("single"), line.alias("paragraph")))
    joined = F.struct(F.lit(False).alias("single"), F.concat_ws(" ", "lines").alias("paragraph"))
    units = F.when(F.size("lines") > 1, F.concat(each, F.array(joined))).otherwise(each)
    return lines.select("id", "third_clause", "run", F.explode(units).alias("unit")).select("id", "third_clause", "run", "unit.*").filter(model.may_score(F.col("paragraph")))


def find_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices of every document.

    Returns one row per row of ``docs``: ``id_col``, ``families`` (sorted, without
    repeats, empty when there is no notice; ``unknown`` for notices that no wording
    confirms), ``n_notices`` (paragraphs that are notices; a wrapped one counts once) and
    ``confidence`` (the largest chance of being one among them, else null). Rows that
    share an id get the notices of all of them.
    """
    model = fit(docs, id_col, text_col)
    scored = model.transform(_paragraphs(docs, model, id_col, text_col))
    scored = scored.withColumn("plain", F.concat(F.lit(" "), F.concat_ws(" ", "words"), F.lit(" ")))
    likely = lambda i: F.get("classes", F.lit(i)) >= NAMED
    confirmed = [F.when(likely(i), F.when(_told(f), F.when(_likeness(f) >= CONFIRMED, F.lit(f)))) for i, f in enumerate(FAMILIES)]
    named = scored.select("id", "run", "single", "chance", F.array_compact(F.array(*confirmed)).alias("named"))
    # As elements of an array, the reported paragraphs are picked after the classifier ran;
    # a plain filter would be moved below it and run it twice.
    hits = F.filter(F.array(F.struct("single", "chance", "named")), lambda hit: (hit["chance"] >= 0.5) | (F.size(hit["named"]) > 0))
    none = F.array().cast("array<string>")
    runs = (
        named.select("id", "run", F.explode(hits).alias("hit")).select("id", "run", "hit.*")
        .groupBy("id", "run")
        .agg(
            F.array_distinct(F.flatten(F.collect_list(F.when(F.col("single"), F.col("named"))))).alias("in_lines"),
            F.coalesce(F.max(F.when(~F.col("single"), F.col("named"))), none).alias("in_all"),
            F.count_if(F.col("single") & (F.size("named") > 0)).alias("known"),
            F.count_if(F.col("single") & (F.size("named") == 0)).alias("unknown"),
            F.max("chance").alias("chance"),
        )
        .withColumn("wrapped", F.array_except("in_all", "in_lines"))
    )
    # Lines without a family of their own belong to the wrapped notice, if there is one.
    is_wrapped, nameless = F.size("wrapped") > 0, (F.col("unknown") > 0) | (F.col("known") == 0)
    found = (
        runs.select(
            "id", "chance",
            F.when(is_wrapped, F.concat("in_lines", "wrapped")).when(nameless, F.concat("in_lines", F.array(F.lit("unknown")))).otherwise(F.col("in_lines")).alias("families"),
            F.when(is_wrapped, F.col("known") + F.size("wrapped")).otherwise(F.greatest(F.col("known") + F.col("unknown"), F.lit(1))).alias("notices"),
        )
        .groupBy("id")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("families")))).alias("families"), F.sum("notices").alias("n_notices"), F.max("chance").alias("confidence"))
        .withColumnRenamed("id", "__id")
    )
    ids = docs.select(id_col)
    return ids.join(found, ids[id_col].eqNullSafe(F.col("__id")), "left").select(
        id_col, F.coalesce("families", none).alias("families"), F.coalesce("n_notices", F.lit(0)).alias("n_notices"), "confidence"
    )
