"""Licence notices are named; ordinary talk of licences is left alone."""

from pyspark.sql import functions as F

from ratepanel.llm import licences
from ratepanel.llm.licences import licence_notices


def test_notices_among_ordinary_paragraphs(spark):
    # Made-up documents around real notices.
    plain = "The river runs past the old mill.\nNobody had seen the ferry since noon."
    rows = [(i, f"{plain}\nChapter {i} tells how the harbour grew.", None) for i in range(200)]
    notices = {900: ("Licensed under the Apache License, Version 2.0.", "Apache"), 901: ("Released under the MIT license", "MIT"),
               902: ("This work is licensed under the GNU General Public License, version 3.", "GPL"),
               903: ("Licensed under CC BY-NC 4.0.", "Creative Commons"), 904: ("all rights reserved", "All rights reserved"),
               905: ("Released under CC BY-SA 4.0.", "Creative Commons"), 906: ("Distributed under the GPL v3.", "GPL"),
               907: ("Dedicated to the public domain (CC0).", "Creative Commons"),
               # Wordings that are no template.
               908: ("This library is licensed under the Eclipse Public License, version 2.0.", "EPL"),
               909: ("The code is distributed under the ISC License.", "ISC"), 910: ("Licensed under the Boost License, Version 1.0.", "Boost"),
               911: ("The source files are subject to the Mozilla Public License.", "MPL"),
               912: ("Made available under the Apache License, Version 2.0.", "Apache"),
               # A notice wrapped over several lines is one paragraph.
               915: ("Permission is hereby granted, free of charge, to any person obtaining\n  a copy of this software and\n"
                     "associated documentation files, to deal in it.", "MIT")}
    rows += [(i, f"{plain}\n{text}", "x") for i, (text, _) in notices.items()]
    rows += [(950, "The driver kept the licence in a drawer.", None), (951, "You need permission to fish here.", None),
             (952, None, None), (953, "", None), (None, "Licensed under CC BY-NC 4.0.", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, family string")
    got = {r.doc_id: (r.paragraph, r.family) for r in licence_notices(docs).collect()}
    assert got == {i: (2, family) for i, (_, family) in notices.items()} | {None: (0, "Creative Commons")}
    assert licence_notices(docs.limit(0)).count() == 0


def test_every_ordinary_paragraph_is_learnt_from(spark):
    # Made-up paragraphs, and one that holds a template's wording.
    docs = spark.range(6_000).select(F.col("id").alias("doc_id"), F.concat(
        F.lit("The source of river "), "id", F.lit(" lies in a public wood."), F.when(F.col("id") == 7, "\nAll rights reserved.").otherwise("")).alias("text"))
    read = licences._read_paragraphs(docs, *licences._wording(spark))
    assert licences.ordinary_kinds(read).agg(F.sum("n")).first()[0] == 6_000
    wording = set(licences._wording(spark)[0])
    row = licences._counted(spark.createDataFrame([("(The source, the Source code of THE river)",)], "text string"), sorted(wording)).select(
        "known", licences.grams(F.col("text")).alias("grams"), "least_grams").first()
    assert set(row.known) == set(row.grams) & wording and row.least_grams <= len(set(row.grams))
