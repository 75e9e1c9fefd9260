"""Licence notices in made-up texts, held-out wordings and ordinary prose."""

from __future__ import annotations

from tillroll.llm.licences import licence_notices, plain, worded_notices


def test_notices_are_found_and_prose_is_left_alone(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    notices = {
        10_000_001: ("Some words.\nLicensed under the Apache License, Version 2.0.", 1, "apache-2.0"),
        10_000_002: ("this work is licensed under the GNU General Public License, version 3. Thanks", 0, "gpl-3.0"),
        10_000_003: ("a\nb\nThe code was released under the MIT License in May.", 2, "mit"),
        10_000_004: ("Licensed under CC BY-NC 4.0.", 0, "cc-by-nc-4.0"),
    }
    plain = ["the driver has a licence and rights", None, "", " \n\n", "You may not use this road. Free of charge."]
    rows = [(i, text) for i, (text, _, _) in notices.items()] + [(20_000_000 + i, text) for i, text in enumerate(plain)]
    added = documents.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    found = licence_notices(added.withColumn("licence", added["text"])).collect()
    assert {(r.doc_id, r.paragraph, r.licence) for r in found if r.doc_id > 10_000_000} == {(i, p, f) for i, (_, p, f) in notices.items()}
    word = {"apache-2.0": "Apache", "gpl-3.0": "GNU", "mit": "MIT License", "cc-by-nc-4.0": "CC BY-NC", "all-rights-reserved": "reserved"}
    lines = {(r.doc_id, i): line for r in documents.collect() for i, line in enumerate((r.text or "").split("\n"))}
    own = {(r.doc_id, r.paragraph): r.licence for r in found if r.doc_id < 10_000_000}
    assert own == {k: f for k, line in lines.items() for f, w in word.items() if w in line}


def licences_of(spark, data_root, texts):
    """The line and licence of every notice in each text, found beside ordinary documents."""
    documents = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text")
    rows = spark.createDataFrame([(10_000_000 + i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    found = licence_notices(documents.union(rows)).where("doc_id >= 10000000").collect()
    return [sorted((r.paragraph, r.licence) for r in found if r.doc_id == 10_000_000 + i) for i in range(len(texts))]


def test_notices_wrapped_over_lines(spark, data_root):
    gpl = """# Counts tills.
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# You should have received a copy of the GNU General Public License
# along with this program."""
    mit = " * Permission is hereby granted, free of charge, to\n * any person obtaining a copy of this\n * software and associated\n * documentation files"
    texts = [gpl, mit, "Licensed under the\nApache License,\nVersion 2.0.", "words\nAll rights\nreserved."]
    assert licences_of(spark, data_root, texts) == [[(3, "gpl-3.0")], [(0, "mit")], [(1, "apache-2.0")], [(1, "all-rights-reserved")]]


def test_licences_and_versions_are_told_apart(spark, data_root):
    notices = {
        "This work is licensed under the GNU Lesser General Public License, version 3.": "lgpl-3.0",
        "This work is licensed under the GNU General Public License, version 2.": "gpl-2.0",
        "This file is released under the terms of version 2 of the GNU General Public License.": "gpl-2.0",
        "Licensed under the GNU GPL.": "gpl",
        "// This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0.": "mpl-2.0",
        "SPDX-License-Identifier: BSD-2-Clause": "bsd-2-clause",
        "Licensed under CC BY-SA 3.0.": "cc-by-sa-3.0",
        "Released under the Harbour Lantern License.": "unknown",
        "SPDX-License-Identifier: OFL-1.1": "unknown",
    }
    plain = ["He was released under a bridge where a dog lost its licence", "distributed under the License is distributed on an AS IS basis. See the License"]
    assert licences_of(spark, data_root, [*notices, *plain]) == [*([(0, licence)] for licence in notices.values()), [], []]


def test_headings_labels_and_choices_of_licences(spark, data_root):
    texts = [
        "SPDX-License-Identifier: Apache-2.0 OR MIT",
        "MIT License\n\nCopyright (c) 2020 A. Person",
        "Apache License\nVersion 2.0, January 2004",
        "License: MIT",
        "Er kam mit dem Zug und ging mit ihr. The General Public License was the topic of a long talk.",
    ]
    expected = [[(0, "apache-2.0"), (0, "mit")], [(0, "mit")], [(0, "apache-2.0")], [(0, "mit")], []]
    assert licences_of(spark, data_root, texts) == expected


def test_the_classifier_misses_no_worded_notice(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    long = "word " * 200_000 + "\nLicensed under the Apache License, Version 2.0.\n" + "other " * 5
    documents = documents.union(spark.createDataFrame([(-1, long), (-2, long)], "doc_id long, text string"))
    plainly = {(r.doc_id, n.line, n.licence) for r in documents.collect() for n in worded_notices(r.text or "", plain(r.text or ""), 0.6)}
    found = {(r.doc_id, r.paragraph, r.licence) for r in licence_notices(documents).collect()}
    assert found == plainly and (-1, 1, "apache-2.0") in found


def test_no_documents(spark):
    assert licence_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0
