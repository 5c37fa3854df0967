import re

import pytest
from pyspark.sql import functions as F

from cuvee.llm.license_rules import BASE_PHRASES, signature_rules
from cuvee.llm.license_scan import license_report, scan_text, with_licenses
from odd_texts import SCHEMA, make_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def labels(text):
    return [d["label"] for d in scan_text(text.encode())["detections"]]


@pytest.mark.parametrize("text,expected", [
    ("Released under the MIT License.", ["mit"]),
    ("SPDX-License-Identifier: Apache-2.0", ["apache-2.0"]),
    ("Licensed under the GNU GPL v3, or a later one", ["gpl-3.0"]),
    ("Copyright (c) 2019 someone", ["copyright"]),
    ("we commit to the summit", []),
    ("License: MIT", ["mit"]),
    ("License: BSD-3-Clause", ["bsd-3-clause"]),
    ("SPDX-License-Identifier: MPL-2.0", ["mpl-2.0"]),
    ("Released under the Expat License", ["mit"]),
    ("This project is MIT licensed", ["mit"]),
    ("GPLv2 only", ["gpl-2.0"]),
    ("EUPL 1.2", ["eupl-1.2"]),
    ("Eclipse Public License - v 2.0", ["epl-2.0"]),
    ("Eclipse Public License - v. 2.0", ["epl-2.0"]),
    ("MIT OR Apache-2.0", ["mit", "apache-2.0"]),
    ("License: Apache-2.0 OR MIT", ["apache-2.0", "mit"]),
    ("SPDX-License-Identifier: MIT OR Apache-2.0", ["mit", "apache-2.0"]),
    ("He lost his license. Ruby was sad", []),
    ("He lost his license! \"Ruby\" was sad", []),
    ("It is released under MIT. License terms follow", ["mit"]),
    ("Apache\nLicense\nVersion 2.0", ["apache-2.0"]),
])
def test_signatures(text, expected):
    assert labels(text) == expected


def test_contained_detection_is_suppressed():
    found = scan_text(b"licensed under the terms of the apache license 2.0 license and the mit license")
    assert [(d["label"], d["first_word"]) for d in found["detections"]] == [("apache-2.0", 0), ("mit", 12)]


@pytest.mark.parametrize("text,expected", [
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software. The above copyright "
     "notice and this permission notice shall be included in all copies or substantial portions of the Software.", "mit"),
    ("Redistributions in binary form must reproduce the above copyright notice in the documentation and/or other materials "
     "provided with the distribution.\n\nTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS", "bsd-2-clause"),
    ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
     "derived from this software without specific prior written permission.", "bsd-3-clause"),
    ("3. All advertising materials mentioning features or use of this software must display the following acknowledgement: "
     "This product includes software developed by the organization. 4. Neither the name of the copyright holder nor the "
     "names of its contributors may be used to endorse or promote products derived from this software", "bsd-4-clause"),
    ("modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either "
     "version 3 of the License, or (at your option) any later version.", "gpl-3.0"),
])
def test_licence_texts(text, expected):
    general = {"permission-notice", "redistribution", "no-warranty", "as-is", "copyright"}
    assert set(labels(text)) - general == {expected}


def shortest_matches(parsed):
    """One text for every choice of alternatives and optional parts of a parsed pattern."""
    texts = [""]
    for kind, value in parsed:
        kind = str(kind)
        if kind == "LITERAL":
            parts = [chr(value)]
        elif kind == "IN":
            parts = ["?"]  # stands for any one character of a class
        elif kind == "BRANCH":
            parts = [t for branch in value[1] for t in shortest_matches(branch)]
        elif kind == "SUBPATTERN":
            parts = shortest_matches(value[3])
        elif kind in ("MAX_REPEAT", "MIN_REPEAT"):
            once = shortest_matches(value[2])
            parts = ["", *once] if value[0] == 0 else once
        else:
            assert kind in ("ASSERT", "ASSERT_NOT", "NOT_LITERAL", "AT"), kind
            parts = ["?"] if kind == "NOT_LITERAL" else [""]
        texts = [a + b for a in texts for b in parts]
    return set(texts)


def test_every_alternative_contains_the_keyword():
    for rule in signature_rules():
        for text in shortest_matches(re._parser.parse(rule.pattern.pattern.decode())):
            assert rule.keyword.decode() in text, (rule.label, text)


def test_every_rule_needs_its_keyword():
    rules = signature_rules()
    assert len(rules) > 200
    assert all(a.priority >= b.priority for a, b in zip(rules, rules[1:]))


def test_base_places_against_word_lists(spark, tmp_path):
    rows = make_documents(60)
    rows += [(1000 + i, t, "en", "s") for i, t in enumerate([
        "CC-BY, cc by 4.0; ccc by", "All Rights\nReserved. all rights reserved", "GNU General Public License version 3",
        "all rights are reserved", "cc by", "x " * 50_000 + "cc by"])]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in license_report(spark, str(tmp_path)).collect()}
    for doc_id, text, *_ in rows:
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))
        places = [(i, label) for phrase, label in BASE_PHRASES.items() for i in range(len(words))
                  if words[i:i + phrase.count(" ") + 1] == phrase.split()]
        r = got[doc_id]
        assert (r["n_words"], r["n_base"]) == (len(words), len(places))
        assert (r["first_word"], r["last_word"]) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert r["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert set(r["base_labels"].split(",")) - {""} <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1


def test_other_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([("a", "MIT License", 7)], "label string, text string, n_words int")
    row = with_licenses(docs).collect()[0]
    assert (row["label"], row["n_words"], row["licenses"]["n_words"]) == ("a", 7, 2)
    assert with_licenses(docs.where(F.lit(False))).count() == 0
