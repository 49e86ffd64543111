"""Test license detection in synthetic text and compare retrieval with a brute-force search."""

import random
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from patronage.llm import queries
from patronage.llm.license_bodies import LICENSE_BODIES
from patronage.llm.license_scan import TemplateIndex, scan_licenses
from patronage.llm.license_texts import TEMPLATES
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    plain_words,
    get_executed_plan,
    generate_text,
)

NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def shingles(words):
    return list(zip(words, words[1:], words[2:]))


def make_gnu_notice(variant, version, grant):
    return f"""This library is free software; you can redistribute it and/or modify it under the
    terms of the GNU {variant} General Public License {version} as published by the Free Software
    Foundation; {grant}. This library is distributed in the hope that it will be useful, but WITHOUT
    ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR
    PURPOSE. See the GNU {variant} General Public License for more details."""


def test_each_template_matches_at_any_offset_and_outranks_similar_templates():
    index = TemplateIndex()
    for name, template in TEMPLATES:
        offsets = (0, 1, 63, 200)
        texts = [
            f"{generate_text(1, offset)} {template.upper()} {generate_text(2, offset)}"
            for offset in offsets
        ]
        expected = [
            [(name, 1.0, offset, len(plain_words(template)))] for offset in offsets
        ]
        assert index.matches(pa.array(texts)) == expected


@pytest.mark.parametrize(
    ("text", "name"),
    [
        ("GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007", "LGPL-3.0"),
        ("GNU LIBRARY GENERAL PUBLIC LICENSE\n   Version 2, June 1991", "LGPL-2.0"),
        ("This file is subject to the Mozilla Public License Version 1.1", "MPL-1.1"),
        (
            "Copy it under the terms of the GNU Free Documentation License, Version 1.3",
            "GFDL-1.3",
        ),
        (
            "Available under the terms of the GNU Lesser General Public License.",
            "LicenseRef-LGPL",
        ),
        (
            make_gnu_notice(
                "Library", "", "either version 2 of the License, or any later"
            ),
            "LGPL-2.0",
        ),
        (
            make_gnu_notice(
                "", "", "either version 1, or (at your option) any later version"
            ),
            "GPL-1.0",
        ),
        (
            make_gnu_notice(
                "", "", "either version 2, or (at your option) any later version"
            ),
            "GPL-2.0",
        ),
        (make_gnu_notice("", "", "version 3"), "GPL-3.0"),
        (make_gnu_notice("", "version 2", ""), "GPL-2.0"),
    ],
)
def test_distinguishes_license_versions_and_variants(text, name):
    [matches] = TemplateIndex().matches(
        pa.array([f"{generate_text(1, 40)} {text} {generate_text(2, 40)}"])
    )
    assert {match.license for match in matches} == {name}


def test_detects_long_licenses_from_terms_without_title_or_notice():
    index, actual = TemplateIndex(), {}
    for name, body in LICENSE_BODIES.items():
        terms = (
            body.split("END OF TERMS")[0].split("ADDENDUM")[0].split("\nExhibit A")[0]
        )
        words = plain_words(terms.split("modification follow.")[-1])[60:]
        [matches] = index.matches(
            pa.array(
                [f"{generate_text(1, 40)} {' '.join(words)} {generate_text(2, 40)}"]
            )
        )
        actual[name] = [m.license for m in matches if m.n_words > 0.9 * len(words)]
    assert actual == {name: [name] for name in LICENSE_BODIES}


def test_long_license_does_not_suppress_adjacent_matches():
    index = TemplateIndex()
    notice = "under the terms of the GNU General Public License, version 1"
    for first, second in product(
        ["GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1"], repeat=2
    ):
        text = f"{LICENSE_BODIES[first]} {LICENSE_BODIES[second]} {generate_text(1, 9)} {notice}"
        [matches] = index.matches(pa.array([text]))
        assert [match.license for match in matches] == [first, second, "GPL-1.0"]


@pytest.mark.parametrize("length", [12, 35, 130])
def test_bands_retrieve_exactly_the_mutated_copies_meeting_containment_threshold(
    length,
):
    rng, texts = random.Random(length), []
    template = generate_text(length, length).replace("w", "t").split()
    for seed in range(300):
        mutated_words = [word if rng.random() > 0.07 else "other" for word in template]
        texts.append(
            f"{generate_text(seed, seed)} {' '.join(mutated_words)} {generate_text(seed, 9)}"
        )
    template_shingles = set(shingles(template))
    containment_scores = [
        len(template_shingles.intersection(shingles(text.split())))
        / len(template_shingles)
        for text in texts
    ]
    actual = TemplateIndex([("own", " ".join(template))]).matches(pa.array(texts))
    assert [[m.containment for m in row] for row in actual] == [
        [s] * (s >= 0.8) for s in containment_scores
    ]
    assert 60 < sum(map(len, actual)) < 240


def test_does_not_match_scattered_fragments_or_across_documents():
    words = plain_words(dict(reversed(TEMPLATES))["MIT"])
    scattered_text = " ".join(
        f"{' '.join(words[i : i + 30])} {generate_text(i, 200)}"
        for i in range(0, 170, 28)
    )
    assert TemplateIndex().matches(
        pa.array([scattered_text, "all rights", "reserved"])
    ) == [[], [], []]


def test_tie_breaking_empty_index_and_invalid_templates():
    duplicate_index = TemplateIndex([("b", "one two three"), ("a", "one two three")])
    assert duplicate_index.matches(pa.array(["One, two; three"])) == [
        [("a", 1.0, 0, 3)]
    ]
    assert TemplateIndex([]).matches(pa.array(["one two three"])) == [[]]
    with pytest.raises(ValueError, match="at least 3 words"):
        TemplateIndex([("a", "too short")])


def test_handles_edge_case_long_and_duplicate_texts(spark):
    long_text = f"{generate_text(3, 300_000)} {' '.join(NOTICES)}"
    docs_df = documents(
        spark, [long_text, long_text, "All rights reserved. " * 3000, *EDGE_CASE_TEXTS]
    )
    scanned_df = scan_licenses(docs_df.withColumn("licenses", F.lit("x"))).drop("text")
    rows = collect_by_id(scanned_df)
    assert rows[0]["licenses"] == rows[1]["licenses"] == sorted(NOTICES.values())
    assert len(
        rows[2]["license_matches"]
    ) == 3000 and "Exchange" not in get_executed_plan(scanned_df)
    assert all(rows[3 + i]["licenses"] == [] for i in range(len(EDGE_CASE_TEXTS)))
    assert scan_licenses(documents(spark, [])).collect() == []


def test_report_detects_license_notices_in_corpus(spark, medium):
    actual = collect_by_id(queries.document_licenses(spark, medium))
    notice_count = 0
    for doc in queries.read_corpus_table(spark, medium, "documents").collect():
        expected_licenses = {
            name for notice, name in NOTICES.items() if notice in doc.text
        }
        assert expected_licenses <= set(actual[doc.doc_id]["licenses"])
        if not {"license", "licensed", "reserved"}.intersection(plain_words(doc.text)):
            assert actual[doc.doc_id]["n_matches"] == 0
        notice_count += len(expected_licenses)
    assert notice_count > 10
