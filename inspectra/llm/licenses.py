"""Find licence notices in documents with a trained paragraph classifier.

A logistic regression over hashed words and word pairs tells licence families
apart; ordinary paragraphs of the corpus are its unknown class, whose cut is set on text kept out of the fit.  A prediction
stands only if the text also holds most word pairs of one of the family's notices.

Neighbouring lines form one paragraph, as notices are often wrapped over lines.  A paragraph
is judged in overlapping passages, so a notice is found however much text surrounds it.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.llm.shared import documents, stored

#: Usual notices of each licence family, none longer than ``STEP`` words.  Short ones count inside longer sentences.
NOTICES = {
    "AGPL": [
        "under the terms of the GNU Affero General Public License", "under the GNU Affero General Public License", "under the GNU AGPL",
        "under the AGPL", "under the AGPLv3", "under AGPLv3", "License-Identifier: AGPL",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "This project is released under the Apache License 2.0.",
        "under the Apache License", "under Apache 2.0", "License-Identifier: Apache",
    ],
    "Boost": ["Distributed under the Boost Software License, Version 1.0.", "under the Boost Software License", "License-Identifier: BSL"],
    "BSD": [
        "Licensed under the BSD License.",
        "Released under the 3-Clause BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "under the BSD License", "under the BSD 3-Clause License", "under the BSD 2-Clause License", "by a BSD-style license", "License-Identifier: BSD",
    ],
    "Creative Commons": [
        "Licensed under CC BY 4.0.", "Licensed under CC BY-SA 4.0.", "Licensed under CC BY-NC 4.0.", "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "under a Creative Commons", "under the Creative Commons", "under CC BY", "under CC0", "License-Identifier: CC", "License-Identifier: CC0",
    ],
    "Eclipse": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License.",
        "under the Eclipse Public License", "License-Identifier: EPL",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "Released under the GNU GPL.",
        "under the GNU General Public License", "under the GPL", "under the GPLv2", "under the GPLv3", "under GPLv2", "under GPLv3", "License-Identifier: GPL",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
        "under the ISC License", "License-Identifier: ISC",
    ],
    "LGPL": [
        "under the terms of the GNU Lesser General Public License", "under the GNU Lesser General Public License", "under the GNU LGPL",
        "under the LGPL", "under the LGPLv3", "under LGPLv3", "License-Identifier: LGPL",
    ],
    "MIT": [
        "Released under the MIT License.", "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
        "under the MIT License", "License-Identifier: MIT",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
        "under the Mozilla Public License", "under the MPL", "License-Identifier: MPL",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain.", "under the Unlicense", "License-Identifier: Unlicense"],
    "zlib": [
        "This software is provided as-is, without any express or implied warranty. In no event will the authors be held liable for any damages.",
        "under the zlib License", "License-Identifier: Zlib",
    ],
}
#: Words between the starts of two passages of a paragraph; a passage has twice as many.
STEP = 32
#: Notices of up to so many word pairs must be there whole, as ordinary text holds some of their pairs.
SHORT = 4
FAMILIES = ["unknown", *NOTICES]
#: Words of the notices that ordinary text is full of.
EVERYDAY = set("0 2 3 4 a and any are be by can charge code copy file following for form forms free general in is it may modify not "
               "obtaining of or person program project provided public released source subject terms that the this to under use version with "
               "without work you".split())


def _plain_words(notice: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in notice.lower()).split()


def _with_features(rows: DataFrame, text: Column) -> DataFrame:
    """Add ``features``, the hashed words and word pairs that any notice has, so that text around a notice does not count."""
    known = sorted({t for notices in NOTICES.values() for n in notices for w in [_plain_words(n)] for t in [*w, *map(" ".join, pairwise(w))]})
    words = F.split(F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")
    paired = NGram(n=2, inputCol="words", outputCol="pairs").transform(rows.withColumn("words", words))
    hashed = HashingTF(numFeatures=1 << 14, binary=True, inputCol="terms", outputCol="features")
    return hashed.transform(paired.withColumn("terms", F.array_intersect(F.concat("words", "pairs"), F.lit(known))))


def _within(key: str, word: str) -> bool:
    return key in word if len(key) > 4 else key == word


def _needed_words(min_overlap: float, whole: int = 0) -> list[str]:
    """Words of which every paragraph that shares ``min_overlap`` of any notice's word pairs has at least one.

    From each notice, words are taken until the pairs without one are too few to reach the
    overlap alone.  Long words also count inside others; everyday words are the last choice.  Notices of up to
    ``whole`` pairs are only shared if all their pairs are.
    """
    needed = ["license"]
    for notice in (n for notices in NOTICES.values() for n in notices):
        words = _plain_words(notice)
        pairs = left = set(pairwise(words))
        while True:
            left = {p for p in left if not any(_within(k, w) for k in needed for w in p)}
            if len(left) < (1 if len(pairs) <= whole else min_overlap) * len(pairs):
                break
            covered = lambda w: sum(any(_within(w, v) for v in p) for p in left)
            needed.append(max(sorted({w for p in left for w in p}), key=lambda w: (w not in EVERYDAY, len(w) > 4, covered(w), len(w))))
    return needed


def _has_any(text: Column, words: list[str]) -> Column:
    """True if a text holds one of the words in any case; it is lower-cased once for all of them."""
    def holds(lowered: Column, word: str) -> Column:
        inside = lowered.contains(word)
        return inside if len(word) > 4 else inside & lowered.rlike(rf"(?<![\p{{L}}\p{{N}}]){word}(?![\p{{L}}\p{{N}}])")

    return F.exists(F.array(F.lower(text)), lambda t: reduce(or_, (holds(t, w) for w in words)))


def train_license_model(paragraphs: DataFrame, ordinary: int = 2000) -> LogisticRegressionModel:
    """Fit on the notices and on ``ordinary`` paragraphs, drawn by hash, that do not speak of licences.

    ``paragraphs`` has a column ``paragraph``.  Notices also count amid the words of
    ordinary paragraphs, as they stand in running text.  Only hashes are shuffled to draw
    the ordinary paragraphs, which are then stored, as fitting reads them many times.
    """
    spark = paragraphs.sparkSession
    usable = paragraphs.where(~_has_any(F.col("paragraph"), ["licenc", "licens", "copyright", "redistribut", "permission", "public domain", "gpl", "gplv"])).select("paragraph", F.xxhash64("paragraph").alias("hash"))
    smallest = usable.select("hash").distinct().orderBy("hash").limit(ordinary).agg(F.max("hash")).first()[0]
    drawn = stored(usable.where(F.col("hash") <= F.lit(smallest)).select("paragraph").distinct(), "ordinary-paragraphs")
    plain = drawn.select(F.lit(0.0).alias("label"), "paragraph").union(
        spark.createDataFrame([(0.0, ""), (0.0, "Released under the old bridge."), (0.0, "The license plate was lost.")], "label double, paragraph string"))
    named = [(float(i), n) for i, f in enumerate(FAMILIES) if i for n in NOTICES[f]]
    notices = spark.createDataFrame([(k, *n) for k, n in enumerate(named)], "notice_no int, label double, notice string")
    alone = notices.select("label", F.explode(F.array("notice", F.concat(F.lit("Our text. "), "notice"), F.concat("notice", F.lit(" See the file for more.")))).alias("paragraph"))
    words = F.split("paragraph", r"\s+")
    half = STEP // 2
    amid = drawn.withColumn("notice_no", F.pmod(F.hash("paragraph"), F.lit(len(named)))).join(F.broadcast(notices), "notice_no").select(
        "label", F.concat_ws(" ", F.slice(words, 1, half), "notice", F.slice(words, half + 1, half)).alias("paragraph"))
    counted = plain.withColumn("weight", F.lit(0.2)).union(alone.union(amid).withColumn("weight", F.lit(5.0)))
    # Short made-up sentences and bare notices are always learnt from.
    kept_out = F.pmod(F.xxhash64("paragraph"), F.lit(5)) == 0
    judged = drawn.select(F.lit(0.0).alias("label"), "paragraph").union(amid).where(kept_out)
    learnt = counted.join(F.broadcast(judged.select("paragraph")), "paragraph", "left_anti")
    fitted = LogisticRegression(regParam=0.001, maxIter=60, family="multinomial", weightCol="weight")
    model = fitted.fit(_with_features(learnt, F.col("paragraph")).coalesce(1))
    return model.setThresholds([1.0] + [_unknown_cut(model, judged)] * len(NOTICES))


def _unknown_cut(model: LogisticRegressionModel, judged: DataFrame) -> float:
    """How many times likelier than the unknown class a family must be.

    It lies halfway, in logarithms, between the odds that 99% of the ordinary paragraphs stay
    below and those that 99% of the notices exceed; without either kind it is one.
    """
    chance = vector_to_array("probability")
    odds = F.log(F.array_max(F.slice(chance, 2, len(NOTICES))) + 1e-12) - F.log(chance[0] + 1e-12)
    scored = model.transform(_with_features(judged, F.col("paragraph"))).select("label", odds.alias("odds"))
    ordinary, notices = scored.agg(
        F.percentile(F.when(F.col("label") == 0, F.col("odds")), F.lit(0.99)), F.percentile(F.when(F.col("label") > 0, F.col("odds")), F.lit(0.01))).first()
    return 1.0 if ordinary is None or notices is None else math.exp((ordinary + notices) / 2)


def scan_licenses(docs: DataFrame, model: LogisticRegressionModel, id_col: str = "doc_id", text_col: str = "text",
                  min_overlap: float = 0.6) -> DataFrame:
    """One row for each paragraph and licence family of which it holds a notice.

    Returns the id, ``paragraph_no`` (from 0), ``family``, ``probability``, ``overlap`` (share
    of the nearest notice's word pairs found) and ``passage``, the part of the paragraph that is
    nearest to a notice.  Blank lines part paragraphs and are none themselves.  NULL and empty texts have
    none; repeated rows are reported one by one.  Only passages that can reach ``min_overlap`` are
    scored, and no others could be reported.
    """
    spark = docs.sparkSession
    possible = lambda text: _has_any(F.col(text), _needed_words(min_overlap, SHORT)) if min_overlap > 0 else F.lit(True)
    paragraphs = F.filter(F.split(text_col, r"\n\s*\n"), lambda p: p.rlike(r"\S"))
    words = F.split(F.trim("paragraph"), r"\s+")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - STEP, F.lit(1)), F.lit(STEP))
    passages = (
        docs.where(possible(text_col)).select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"), F.posexplode(paragraphs).alias("paragraph_no", "paragraph"))
        .where(possible("paragraph")).select("id", "text", "paragraph_no", words.alias("words"))
        .select("id", "text", "paragraph_no", F.posexplode(F.transform(starts, lambda s: F.array_join(F.slice("words", s, 2 * STEP), " "))).alias("passage_no", "passage"))
        .where(possible("passage")))
    scored = model.transform(_with_features(passages, F.col("passage")))
    hits = scored.where(F.col("prediction") > 0).select(
        "id", "text", "paragraph_no", "passage_no", "passage", "pairs", F.col("prediction").cast("int").alias("family_no"),
        vector_to_array("probability")[F.col("prediction").cast("int")].alias("probability"))
    notices = spark.createDataFrame([(i, n) for i, f in enumerate(FAMILIES) if i for n in NOTICES[f]], "family_no int, notice string")
    notices = _with_features(notices, F.col("notice")).select("family_no", F.array_distinct("pairs").alias("notice_pairs"))
    by_family = notices.groupBy("family_no").agg(F.collect_list("notice_pairs").alias("notices"))

    def share(notice: Column) -> Column:
        part = F.size(F.array_intersect(notice, F.col("pairs"))) / F.size(notice)
        return F.when((F.size(notice) > SHORT) | (part == 1), part).otherwise(0.0)

    names = F.array(*map(F.lit, FAMILIES))
    near = hits.join(F.broadcast(by_family), "family_no").withColumn("overlap", F.array_max(F.transform("notices", share))).where(F.col("overlap") >= min_overlap)
    # Repeated rows fall into one group, which holds each passage as many times.
    found = near.groupBy("id", "text", "paragraph_no", "family_no").agg(
        F.max(F.struct("overlap", "probability", "passage")).alias("best"), (F.count("*") / F.size(F.collect_set("passage_no"))).cast("int").alias("copies"))
    return found.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        F.col("id").alias(id_col), "paragraph_no", F.element_at(names, F.col("family_no") + 1).alias("family"), "best.probability", "best.overlap", "best.passage")


def license_report(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices in all stored documents."""
    docs = documents(spark, base).select("doc_id", "text")
    model = train_license_model(docs.select(F.explode(F.split("text", "\n", -1)).alias("paragraph")))
    return scan_licenses(docs, model)
