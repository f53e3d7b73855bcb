"""Tests for license scanning. All repositories, authors and files are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from math import hypot, log
from random import Random

import pytest

from tests.llm.support import generate_text, with_clashing_columns
from tests.support.tables import assert_same_rows, physical_plan
from tillbook.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    LicenseTemplate,
)
from tillbook.llm.licenses import UNRECOGNISED, scan_licenses

APACHE_HEADER = """/*
 * Copyright 2031 Example Authors. All rights reserved.
 *
 * Licensed under the Apache License,
 * Version 2.0 (the "License"); you may not use this file except in
 * compliance with the License. You may obtain a copy of the License at
 *
 *     http://www.apache.org/licenses/LICENSE-2.0
 */
int main() { return 0; }"""
GPL_HEADER = """# Frobnicator is free software; you can redistribute it and/or
# modify it under the terms of the GNU General Public License
# as published by the Free Software Foundation; either version 2
# of the License, or (at your option) any later version.
import frob"""
MIT = "Released under the MIT License."


def files(spark, rows):
    df = spark.createDataFrame(rows, "doc_id bigint, path string, text string")
    return with_clashing_columns(df.coalesce(2))


def test_files_use_own_license_or_inherit_from_nearest_directory(spark):
    long_text = generate_text(Random(1), 30_000)
    cases = [
        ("a/LICENSE", MIT, "MIT", "license_file", "a/LICENSE"),
        ("a/x.c", APACHE_HEADER, "Apache-2.0", "header", "a/x.c"),
        ("a/b/c/d.txt", long_text, "MIT", "inherited", "a/LICENSE"),
        ("a/b/c/d.txt", None, "MIT", "inherited", "a/LICENSE"),
        (
            "a/license.py",
            "Licensed under the Foo License.",
            "MIT",
            "inherited",
            "a/LICENSE",
        ),
        ("a/v/COPYING.txt", GPL_HEADER, "GPL-2.0", "license_file", "a/v/COPYING.txt"),
        ("a/v/deep/y", "", "GPL-2.0", "inherited", "a/v/COPYING.txt"),
        ("a/vv/y", "Wir gehen mit dir.", "MIT", "inherited", "a/LICENSE"),
        ("a/w/LICENSE", "Ask me first.", UNRECOGNISED, "license_file", "a/w/LICENSE"),
        ("a/w/z", "text", UNRECOGNISED, "inherited", "a/w/LICENSE"),
        ("ab/x", "The Apache rode west.", None, None, None),
        (
            "ab/end",
            f"{long_text}\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "header",
            "ab/end",
        ),
        (
            "ab/own",
            "Text.\nAll rights reserved.",
            ALL_RIGHTS_RESERVED,
            "header",
            "ab/own",
        ),
        ("ab/id", "// SPDX-License-Identifier: MIT\ncode", "MIT", "header", "ab/id"),
        ("t/LICENSE.md", MIT, "MIT", "license_file", "t/LICENSE.md"),
        ("t/LICENSE", MIT, "MIT", "license_file", "t/LICENSE"),
        ("t/LICENSE", MIT, "MIT", "license_file", "t/LICENSE"),
        ("t/x", "text", "MIT", "inherited", "t/LICENSE"),
        (None, MIT, "MIT", "header", None),
        (None, None, None, None, None),
    ]
    result = scan_licenses(
        files(spark, [(None, path, text) for path, text, *_ in cases])
    )
    actual = result.select("path", "license", "origin", "license_path")
    assert_same_rows(actual, [(path, *expected) for path, _, *expected in cases])
    assert not re.search("Python|Arrow|Pandas|Cartesian", physical_plan(result))


def test_each_template_matches_its_own_license(spark, tiny_tasks):
    rows = [(n, f"{n}/LICENSE", template.text) for n, template in enumerate(TEMPLATES)]
    result = scan_licenses(files(spark, rows)).select("doc_id", "license", "similarity")
    assert_same_rows(
        result, [(n, template.license, 1.0) for n, template in enumerate(TEMPLATES)]
    )


def test_similarity_equals_tf_idf_cosine(spark):
    template = LicenseTemplate("Own", "own", "use own work at will will")
    texts = ["use use own work at leisure", "at work", "at home", "nothing"]

    def compute_tf_idf(text: str) -> dict[str, float]:
        vocabulary = template.text.split()
        doc_freqs = {
            w: sum(w in t.split() for t in texts) / 4 * (w in vocabulary)
            for w in text.split()
        }
        counts = Counter(text.split())
        return {
            w: (1 + log(n)) * (1 + log(1.01 / (doc_freqs[w] + 0.01)))
            for w, n in counts.items()
        }

    a = compute_tf_idf(texts[0])
    b = compute_tf_idf(template.text)
    cosine = (
        sum(a[w] * b.get(w, 0) for w in a) / hypot(*a.values()) / hypot(*b.values())
    )
    rows = [(n, f"r/{n}", text) for n, text in enumerate(texts)]
    result = scan_licenses(files(spark, rows), [template], min_similarity=0.1).sort(
        "doc_id"
    )
    first_score, *other_scores = [row.similarity for row in result.collect()]
    assert first_score == pytest.approx(cosine, abs=1e-6) and other_scores == [None] * 3
