"""Licence notices in documents, found by a trained paragraph classifier.

Every line of a text becomes a sparse vector of its words and word pairs. A logistic
regression gives each licence family a probability, beside one class for ordinary text. What
is neither ordinary nor surely of a family is an unknown licence; how sure is enough is set on
notices that the model hasn't seen. Neighbouring lines that aren't ordinary are joined where a
sentence runs on, and the paragraph is judged again as a whole, as notices are often wrapped. A
family is only reported if the paragraph also shares enough words with one of its notices.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vatstream.llm.staging import stage
from vatstream.session import read_table

# The usual wording of short licence notices, by family; `gpl` has all GNU licences.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in"
               " compliance with the License.", "Apache License 2.0", "Available under Apache 2.0."],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted.",
            "Use of this source code is governed by a BSD-style license.", "BSD 3-Clause License",
            "Released under the BSD license."],
    "cc": ["Licensed under CC BY 4.0.", "Licensed under CC BY-SA 4.0.", "Licensed under CC BY-NC 4.0.",
           "This work is licensed under a Creative Commons Attribution 4.0 International License.",
           "CC BY 4.0", "CC BY-SA 4.0", "CC BY-NC 4.0"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
            " General Public License as published by the Free Software Foundation.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
            " General Public License as published by the Free Software Foundation, either version 3 of the License,"
            " or (at your option) any later version.",
            "You should have received a copy of the GNU General Public License along with this program.",
            "This file is under GPLv3.", "GPLv2", "GPL 3.0", "GNU GPL v3", "Available under LGPL 2.1", "AGPL 3.0"],
    "mit": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
            " associated documentation files (the \"Software\"), to deal in the Software without restriction.",
            "MIT License"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "MPL 2.0",
            "Available under MPL 2.0."],
}
SPDX = {"apache": ["Apache-2.0"], "bsd": ["BSD-2-Clause", "BSD-3-Clause"],
        "cc": ["CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0", "CC0-1.0"],
        "gpl": ["GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later", "LGPL-2.1-or-later",
                "AGPL-3.0-only"],
        "mit": ["MIT"], "mpl": ["MPL-2.0"],
        "unknown": ["Zlib", "ISC", "EPL-2.0", "Unlicense", "BSL-1.0", "Artistic-2.0", "LicenseRef-Proprietary"]}
# Notices that name no family; they teach what an unknown licence looks like.
UNKNOWN_NOTICES = ["Licensed under the terms of the vendor agreement.", "This work is licensed under its own terms.",
                   "Released under a custom license.", "See the license for the terms of use.",
                   "Use is subject to the license terms of the publisher.", "All rights reserved.",
                   "Copyright 2020 the authors. All rights reserved.",
                   "Licensed under the Eclipse Public License, version 2.0."]
# Sentences with the words of notices that are none.
ORDINARY_LINES = ["You need a driving licence to hire a car.", "The court gave permission to use the building.",
                  "The new version of the software is free.", "They were reserved and knew all their rights.",
                  "The band sued over the copyright of the song.", "The restaurant lost its license last year.",
                  "1 2 3", "Chapter 3", "Version 2.0", "4.0", "2020", "of the", "This is by the way."]
ORDINARY, UNKNOWN = "", "unknown"
CLASSES = [ORDINARY, UNKNOWN, *sorted(NOTICES)]
TEMPLATES = {name: texts + [f"SPDX-License-Identifier: {short}" for short in SPDX[name]]
             for name, texts in {**NOTICES, UNKNOWN: UNKNOWN_NOTICES}.items()}
FEATURES = 1 << 14  # the commonest words and pairs; a notice's have as many rows as it has copies
SAMPLE_ROWS = 5000
WHOLE_WORDS = 5  # shorter notices are only taught whole
PIECE_WORDS = 7  # of wrapped notices
LEAST_SHARED = 0.6
HELD_OUT = 4  # every fourth wording


def _words(paragraph: Column) -> Column:
    """Lower-case runs of ASCII letters and digits, which is what licence notices consist of."""
    return F.array_remove(F.split(F.lower(paragraph), "[^a-z0-9]+"), "")


def _grams(words: Column) -> Column:
    """Words and pairs of neighbours; the last word has none and is repeated, which changes nothing."""
    return F.concat(words, F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.concat_ws(" ", a, b)))


@dataclass
class LicenceModel:
    """The fitted steps, and the probability from which a family is sure."""

    steps: PipelineModel
    surely: float


def _notices() -> list[tuple[str, int]]:
    """Every notice and its class."""
    return [(text, CLASSES.index(name)) for name, texts in TEMPLATES.items() for text in texts]


def _shared(words: Column, texts: list[str]) -> Column:
    """The part of the closest notice's words that a paragraph has."""
    notices = [F.array_distinct(_words(F.lit(text))) for text in texts]
    return reduce(F.greatest, [F.size(F.array_intersect(words, n)) / F.size(n) for n in notices])


def _training_rows(spark: SparkSession, ordinary: DataFrame, sample_rows: int) -> DataFrame:
    """Notices and ordinary lines, whole and with words left out; `wording` numbers the notices.

    Lines of the corpus that speak of licences or are close to a notice teach nothing: nobody
    has said whether they are ordinary.
    """
    notices = _notices()
    known = spark.createDataFrame([(*notice, i) for i, notice in enumerate(notices)],
                                  "text string, label int, wording int")
    sample = stage(ordinary.select(F.explode(F.split("text", "\\R")).alias("text"))
                   .filter((F.length("text") > 0) & ~F.col("text").rlike("(?i)licen[cs]|copyright|spdx"))
                   .filter(F.pmod(F.xxhash64(F.lit(11), "text"), F.lit(100)) < 50)
                   .limit(sample_rows).select(_words(F.col("text")).alias("words")), "ordinary-lines")
    lines = sample.filter(_shared(F.col("words"), [text for text, _ in notices]) < LEAST_SHARED)
    plain = (spark.createDataFrame([(text,) for text in ORDINARY_LINES for _ in range(24)], "text string")
             .select(_words(F.col("text")).alias("words")))
    # Copy k of a notice lacks some words, chosen by a hash of the word, its place and k.
    copies = (known.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(23))))
              .withColumn("all", _words(F.col("text")))
              .withColumn("words", F.filter("all", lambda w, i: (F.col("k") == 0) | (F.size("all") <= WHOLE_WORDS)
                                            | (F.pmod(F.xxhash64(w, i, "k"), F.lit(9)) != 0)))
              .select("words", "label", "wording"))
    # A line of a wrapped notice has some of its words, beginning anywhere.
    at = F.sequence(F.lit(1), F.size("all") - PIECE_WORDS // 2)
    pieces = (known.withColumn("all", _words(F.col("text"))).filter(F.size("all") > 2 * PIECE_WORDS)
              .withColumn("at", F.explode(at))
              .select(F.slice("all", F.col("at"), F.lit(PIECE_WORDS)).alias("words"), "label", "wording"))
    # Most words of new text were never seen, so ordinary lines are also taught by a part of theirs.
    part = lines.select(F.filter("words", lambda w, i: F.pmod(F.xxhash64(w, i), F.lit(3)) == 0).alias("words"))
    return (lines.union(part).union(plain)
            .select("words", F.lit(CLASSES.index(ORDINARY)).alias("label"), F.lit(-1).alias("wording"))
            .union(copies).withColumn("whole", F.lit(True)).union(pieces.withColumn("whole", F.lit(False))))


def _sure_from(chances: np.ndarray, right: np.ndarray) -> float:
    """The probability that best parts right families from wrong ones; the higher one if several do."""
    order = np.argsort(chances, kind="stable")
    chances, right = np.append(0.0, chances[order]), right[order]
    # Mistakes if the first i are called unknown: right ones among them, wrong ones after them.
    wrong = np.append(0, np.cumsum(right)) + np.append(np.cumsum(~right[::-1])[::-1], 0)
    i = len(wrong) - 1 - int(wrong[::-1].argmin())
    return float((chances[i] + np.append(chances, 1.0)[i + 1]) / 2)


def fit_licences(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LicenceModel:
    """Train on the known notices and up to `sample_rows` ordinary lines of the corpus.

    A first model lacks every fourth wording. What it makes of these tells from which
    probability on a family can be believed; the model returned knows all wordings.
    """
    rows = _training_rows(docs.sparkSession, docs.select("text"), sample_rows)
    rows = stage(rows.select(_grams(F.col("words")).alias("grams"), F.col("label").cast("double"), "wording",
                             "whole"),
                 "licence-training")
    rows = rows.coalesce(1)  # a bounded sample; more tasks would only add up gradients
    counts = CountVectorizer(inputCol="grams", outputCol="features", vocabSize=FEATURES, binary=True).fit(rows)
    ready = counts.transform(rows)
    regression = LogisticRegression(maxIter=40, regParam=1e-4, family="multinomial")
    unseen = (F.col("wording") >= 0) & (F.col("wording") % HELD_OUT == HELD_OUT - 1)
    judged = (regression.fit(ready.filter(~unseen)).transform(ready.filter(unseen & F.col("whole")))
              .filter(F.col("prediction") > CLASSES.index(UNKNOWN))
              .select(F.array_max(vector_to_array("probability")).alias("chance"),
                      (F.col("prediction") == F.col("label")).alias("right")).toPandas())
    surely = _sure_from(judged["chance"].to_numpy(float), judged["right"].to_numpy(bool))
    return LicenceModel(PipelineModel([counts, regression.fit(ready)]), surely)


def _judged(paragraphs: DataFrame, model: LicenceModel) -> DataFrame:
    """Add the closest family, its probability, the words shared with its notices and the verdict."""
    licence = F.slice("chances", 2, len(CLASSES) - 1)  # all but ordinary text
    shared = F.lit(0.0)
    for name, texts in TEMPLATES.items():
        shared = F.when(F.col("best") == name, _shared(F.col("words"), texts)).otherwise(shared)
    sure = (F.col("chance") >= model.surely) & (F.col("shared") >= LEAST_SHARED)
    return (paragraphs.withColumn("chance", F.array_max(licence))
            .withColumn("best", F.element_at(F.array(*map(F.lit, CLASSES[1:])),
                                             F.array_position(licence, F.col("chance")).cast("int")))
            .withColumn("shared", shared).withColumn("family", F.when(sure, F.col("best")).otherwise(UNKNOWN)))


def find_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Every paragraph of every text that is a licence notice.

    Returns doc_id, paragraph (the 0-based line it begins at), family, probability and shared (the
    part of the closest notice's words that the paragraph has). The family is `unknown` where the
    model isn't sure of one or its notices don't confirm it. Documents without notices, null
    and empty texts give no row; rows that repeat give theirs again. Other columns of `docs` are
    not read.
    """
    # Words are made before the rows are, so that no filter makes them again.
    line = lambda text: F.struct(_words(text).alias("words"), text.rlike("[.!?][\"')\\]]*\\s*$").alias("ends"))
    lines = (docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
             .select("doc_id", "row", F.posexplode(F.transform(F.split("text", "\\R"), line)).alias("paragraph", "line"))
             .select("doc_id", "row", "paragraph", "line.*"))
    found = (model.steps.transform(lines.withColumn("grams", _grams(F.col("words"))))
             .filter(F.col("prediction") != CLASSES.index(ORDINARY))
             .select("doc_id", "row", "paragraph", "words", "ends", vector_to_array("probability").alias("chances")))
    found = stage(_judged(found, model).drop("chances"), "licence-lines")
    # A line goes on with the one above unless that ends a sentence or both name families of their own.
    above = Window.partitionBy("row").orderBy("paragraph")
    before = F.lag(F.struct("paragraph", "ends", "family")).over(above)
    named = (F.col("family") != UNKNOWN) & (F.col("before.family") != UNKNOWN)
    goes_on = ((F.col("before.paragraph") == F.col("paragraph") - 1) & ~F.col("before.ends")
               & ~(named & (F.col("family") != F.col("before.family"))))
    joined = (found.withColumn("before", before)
              .withColumn("begin", F.when(~F.coalesce(goes_on, F.lit(False)), F.col("paragraph")))
              .withColumn("begin", F.last("begin", ignorenulls=True).over(above))
              .groupBy("row", "begin").agg(F.first("doc_id").alias("doc_id"),
                                           F.array_sort(F.collect_list(F.struct("paragraph", "words"))).alias("lines"))
              .select("doc_id", F.col("begin").alias("paragraph"), F.flatten("lines.words").alias("words")))
    whole = (model.steps.transform(joined.withColumn("grams", _grams(F.col("words"))))
             .select("doc_id", "paragraph", "words", vector_to_array("probability").alias("chances")))
    return _judged(whole, model).select("doc_id", "paragraph", "family", F.col("chance").alias("probability"), "shared")


def scan_document_licences(spark: SparkSession, base: str) -> DataFrame:
    """The licence notices in all documents."""
    docs = read_table(spark, base, "documents")
    return find_licences(docs, fit_licences(docs))
