"""Find licence notices in documents and name their family.

A logistic regression over the words and word pairs that notices are made of, trained
on notices of each family and on all ordinary paragraphs of the corpus that are not held
out, classifies every paragraph that could be confirmed as a notice.
The class of ordinary paragraphs is calibrated: a paragraph stays unknown unless
it looks more like a licence than nearly all held-out paragraphs do that hold no
template's wording. A
predicted family is confirmed by comparing the paragraph with that family's
templates, for which a paragraph must share half of its or a template's words and pairs.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratepanel.llm.folds import held_out
from ratepanel.operators.order_stats import materialize
from ratepanel.sources.tables import read_table

# Usual notices of each licence family.
TEMPLATES = {
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License.",
        "This project is released under the Apache License 2.0."),
    "MIT": (
        "Released under the MIT License.",
        "This project is licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction."),
    "BSD": (
        "Use of this source code is governed by a BSD-style license.",
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met."),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation.",
        "Licensed under the GPL v3."),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0."),
    "Creative Commons": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Dedicated to the public domain (CC0).",
        "Dedicated to the public domain under CC0 1.0."),
    "EPL": (
        "Licensed under the Eclipse Public License 2.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
        "Made available under the EPL 2.0."),
    "ISC": (
        "Released under the ISC License.",
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    "Boost": (
        "Distributed under the Boost Software License, Version 1.0.",
        "Licensed under the Boost Software License 1.0."),
    "All rights reserved": (
        "All rights reserved.",
        "Copyright by the authors. All rights reserved."),
}
FAMILIES = ["unknown", *TEMPLATES]

# Paragraphs that speak of licences without being a notice.
ORDINARY = (
    "Her driving licence was renewed in March.", "The council may license street traders.",
    "He asked for permission to leave early.", "The copyright question was settled in court last year.",
    "A licence fee is due every year.", "The warranty covers repairs for two years.",
    "They reserved all the rooms on the right side.", "The general public was asked to use the other entrance.")

# What all ordinary paragraphs of the corpus weigh together in training; a template weighs 10.
ORDINARY_WEIGHT = 2_000.0

# Share of held-out ordinary paragraphs that must stay unknown.
SPECIFICITY = 0.999

# A line break ends a paragraph unless the next line goes on in lower case with a sentence that has not ended.
PARAGRAPH_END = r"\n(?![ \t]*\p{Ll})|(?<=[.!?:;][ \t\r]?)\n"

# Share of a paragraph's or template's word pairs that the other must contain.
CONFIRMED = 0.5


def grams(text: Column) -> Column:
    """Words of letters and digits in lower case, and pairs of neighbours."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    return F.concat(words, pairs(words))


def pairs(words: Column) -> Column:
    return F.when(F.size(words) < 2, F.array().cast("array<string>")).otherwise(
        F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1),
                   lambda left, right: F.concat_ws(" ", left, right)))


def paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id, paragraph, text`` for every paragraph of ``docs`` that is not blank; wrapped lines are one paragraph."""
    return docs.select("doc_id", F.posexplode(F.split("text", PARAGRAPH_END)).alias("paragraph", "text")).where(
        F.trim("text") != "")


def _wording(spark: SparkSession) -> tuple[list[str], list[list[str]]]:
    """Every word and pair that a template or ordinary example holds, and those of each template."""
    texts = [text for texts in TEMPLATES.values() for text in texts]
    rows = spark.createDataFrame([(n, text) for n, text in enumerate([*texts, *ORDINARY])], "n int, text string").select(
        "n", F.array_distinct(grams(F.col("text"))).alias("grams")).orderBy("n").collect()
    return sorted({gram for row in rows for gram in row.grams}), [row.grams for row in rows[:len(texts)]]


def _telling(templates: list[list[str]]) -> list[str]:
    """Words of which a paragraph must hold one to share the greater part of a template's wording."""
    found = set()
    for template in templates:
        rest = set(template)
        for word in sorted((gram for gram in template if " " not in gram), key=len, reverse=True):
            if len(rest) < CONFIRMED * len(template):
                break
            found.add(word)
            rest = {gram for gram in rest if word not in gram.split(" ")}
    return sorted(found)


def _counted(texts: DataFrame, wording: list[str]) -> DataFrame:
    """``texts`` with their grams of the ``wording`` (``known``), these as ``features``, and ``least_grams``.

    ``least_grams`` is never above the number of different grams: each word but the last has a pair.
    """
    single = [gram for gram in wording if " " not in gram]
    # The one-element arrays keep the text from being split once for each use.
    split = texts.select("*", F.inline(F.array(F.struct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+").alias("_words")))))
    marked = split.select("*", F.inline(F.array(F.struct(
        F.transform("_words", lambda word: F.when(word.isin(single), word)).alias("_marked")))))
    pairs_of_known = F.zip_with("_marked", F.slice("_marked", 2, F.size("_marked")), lambda left, right: F.concat(left, F.lit(" "), right))
    known = marked.select(
        *texts.columns, F.greatest(2 * F.size(F.array_distinct("_words")) - 3, F.lit(1)).alias("least_grams"),
        F.array_distinct(F.filter(F.concat("_marked", pairs_of_known), lambda gram: gram.isin(wording))).alias("known"))
    return CountVectorizerModel.from_vocabulary(wording, inputCol="known", outputCol="features").setBinary(True).transform(known)


def _read_paragraphs(docs: DataFrame, wording: list[str], templates: list[list[str]]) -> DataFrame:
    """Every paragraph of ``docs`` with its ``features``, split once and kept for training and naming.

    ``ordinary`` paragraphs hold the greater part of no template's wording. ``text`` is kept
    where a paragraph shares enough with a template to be confirmed as a notice.
    """
    shared = F.array(*[F.struct(F.size(F.filter("known", lambda gram: gram.isin(template))).alias("common"),
                                F.lit(len(template)).alias("size")) for template in templates])
    # Others share too little with every template.
    close = F.exists("known", lambda gram: gram.isin(_telling(templates))) | (F.size("known") >= CONFIRMED * F.col("least_grams"))
    # The one-element array keeps the columns below from comparing a paragraph several times.
    compared = _counted(paragraphs(docs), wording).select(
        "*", F.inline(F.array(F.struct(F.when(close, shared).otherwise(F.array()).alias("shared")))))
    worded = F.exists("shared", lambda template: template["common"] >= CONFIRMED * template["size"])
    confirmable = F.exists("shared", lambda template: template["common"] >= CONFIRMED * F.least(template["size"], "least_grams"))
    return materialize(compared.select(
        "doc_id", "paragraph", held_out(F.col("doc_id")).alias("held_out"), (~worded).alias("ordinary"),
        F.when(confirmable, F.col("text")).alias("text"), "features"))


def ordinary_kinds(read: DataFrame) -> DataFrame:
    """All ordinary paragraphs: ``held_out, features`` and how many have them (``n``)."""
    return materialize(read.where("ordinary").groupBy("held_out", "features").agg(F.count(F.lit(1)).alias("n")))


def fitted(read: DataFrame, wording: list[str]) -> tuple[LogisticRegressionModel, float]:
    """The classifier, and the licence probability below which a paragraph is unknown.

    Learns from the templates and from all ordinary paragraphs that are not held out; those
    held out set the limit. Paragraphs with equal features are one row with their number.
    """
    spark = read.sparkSession
    ordinary = ordinary_kinds(read)
    n_learnt = ordinary.where("not held_out").agg(F.sum("n")).first()[0] or 1
    notices = [(text, float(FAMILIES.index(family))) for family, texts in TEMPLATES.items() for text in texts]
    known = _counted(spark.createDataFrame(notices + [(text, 0.0) for text in ORDINARY], "text string, label double"), wording)
    examples = known.select("features", "label", F.lit(10.0).alias("weight")).union(
        ordinary.where("not held_out").select("features", F.lit(0.0), F.col("n") * (ORDINARY_WEIGHT / n_learnt)))
    model = LogisticRegression(maxIter=60, regParam=0.001, elasticNetParam=0.2, family="multinomial", weightCol="weight").fit(examples)
    # Rounded, there are at most 10,001 values, however many paragraphs.
    reached = (model.transform(ordinary.where("held_out")).groupBy(F.round(1 - vector_to_array("probability")[0], 4).alias("reached"))
               .agg(F.sum("n").alias("n")).agg(F.percentile("reached", SPECIFICITY, F.col("n"))).first()[0])
    return model, max(0.5, reached or 0.0)


def licence_notices(docs: DataFrame) -> DataFrame:
    """The licence notices in ``docs`` (``doc_id``, ``text``).

    One row per notice: ``doc_id``, ``paragraph`` (its number in the text from 0), ``family``,
    ``probability``, ``similarity`` to the family's closest template, and ``text``.
    Null and empty texts have none.
    """
    wording, templates = _wording(docs.sparkSession)
    read = _read_paragraphs(docs, wording, templates)
    model, least = fitted(read, wording)
    model = model.copy().setRawPredictionCol("").setPredictionCol("")
    # The one-element array keeps the filters below from scoring a paragraph several times.
    scored = model.transform(read.where("text is not null")).select(
        "doc_id", "paragraph", "text", F.inline(F.array(F.struct(vector_to_array("probability").alias("scores")))))
    highest = F.array_max("scores")
    named = (scored.where((F.col("scores")[0] < highest) & (1 - F.col("scores")[0] >= least))
             .select("doc_id", "paragraph", "text", grams(F.col("text")).alias("grams"),
                     F.round(highest, 6).alias("probability"),
                     F.element_at(F.array(*map(F.lit, FAMILIES)), F.array_position("scores", highest).cast("int"))
                     .alias("family")))
    templates = docs.sparkSession.createDataFrame(
        [(family, list(texts)) for family, texts in TEMPLATES.items()], "family string, templates array<string>").select(
        "family", F.transform("templates", grams).alias("templates"))

    def similarity(template: Column) -> Column:
        common = F.size(F.array_intersect("grams", template))
        return common / F.least(F.size(F.array_distinct("grams")), F.size(F.array_distinct(template)))

    return (named.join(F.broadcast(templates), "family")  # one row per family
            .withColumn("similarity", F.round(F.array_max(F.transform("templates", similarity)), 6))
            .where(F.col("similarity") >= CONFIRMED)
            .select("doc_id", "paragraph", "family", "probability", "similarity", "text"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices of all documents."""
    return licence_notices(read_table(spark, data_dir, "documents").select("doc_id", "text"))
