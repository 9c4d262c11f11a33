from __future__ import annotations

from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import license_texts, queries
from starloom.llm.license_templates import TEMPLATES, Template
from starloom.llm.licenses import LicenseMatcher, normalised_words, scan_licenses
from tests.llm.support import (
    create_df,
    make_edge_case_documents,
    prose,
    add_conflicting_columns,
)
from tests.support import to_multiset

MATCHER = LicenseMatcher(TEMPLATES, 0.8)
FULL_TEXTS = {t.license: t.text for t in sorted(TEMPLATES, key=lambda t: len(t.text))}


def found(text: str) -> list[str]:
    return [match.license for match in MATCHER.matches(text)]


def test_each_embedded_template_matches_only_its_own_license():
    for template in TEMPLATES:
        (match,) = MATCHER.matches(f"{prose(1, 30)} {template.text} {prose(2, 30)}")
        length = len(normalised_words(template.text))
        assert match == (
            template.license,
            template.terms,
            1.0,
            30,
            30 + length,
        ), template


@pytest.mark.parametrize(
    ("text", "licenses"),
    [
        ("// RELEASED UNDER THE\n// “MIT” LICENCE", ["MIT"]),
        ("Licensed under the GNU General Public License v3.0", ["GPL-3.0"]),
        ("Licensed under the GNU General Public License, version 1", []),
        (
            "Licensed under CC BY-NC-SA 4.0. Released under the ISC license",
            ["CC-BY-NC-SA-4.0", "ISC"],
        ),
        (
            FULL_TEXTS["BSD-3-Clause"].replace("THE COPYRIGHT HOLDERS", "SOMEONE"),
            ["BSD-3-Clause"],
        ),
        (FULL_TEXTS["MIT"][:300], []),
        ("The license of the pub is under review; all rights matter.", []),
        ("All rights reserved. " * 3000, ["All-Rights-Reserved"] * 3000),
    ],
    ids=range(8),
)
def test_tolerates_wording_changes_but_requires_license_identifier(text, licenses):
    assert found(text) == licenses


@pytest.mark.parametrize(
    ("name", "spdx"),
    [
        ("the MIT License", "MIT"),
        ("the GNU Library General Public License, version 2", "LGPL-2.0"),
        ("the Creative Commons Attribution-NonCommercial 4.0", "CC-BY-NC-4.0"),
        ("the Creative Commons Attribution Non Commercial 4.0", "CC-BY-NC-4.0"),
        ("the Creative Commons Attribution-NoDerivs 3.0", "CC-BY-ND-3.0"),
        ("a Creative Commons Attribution-Share Alike 3.0", "CC-BY-SA-3.0"),
    ],
)
def test_matches_notices_with_under_the_terms_of_wording(name, spdx):
    assert found(f"This work is distributed under the terms of {name}.") == [spdx]


def test_ignores_unrelated_terms_and_bare_license_mentions():
    assert found("Students live under the terms of the MIT housing contract.") == []
    assert (
        found("It means the Creative Commons Attribution-Share Alike 3.0 license.")
        == []
    )


@pytest.mark.parametrize(
    ("text", "appendix", "spdx"),
    [
        (license_texts.APACHE_2, "APPENDIX", "Apache-2.0"),
        (license_texts.GPL_2, "END OF TERMS", "GPL-2.0"),
        (license_texts.GPL_3, "END OF TERMS", "GPL-3.0"),
        (license_texts.LGPL_2_1, "END OF TERMS", "LGPL-2.1"),
        (license_texts.MPL_2, "Exhibit A - ", "MPL-2.0"),
    ],
    ids=range(5),
)
def test_detects_long_license_without_appendix(text, appendix, spdx):
    assert found(text[: text.index(appendix)]) == [spdx]


WORDS = st.sampled_from("abcde")


@settings(deadline=None, max_examples=400)
@given(
    st.lists(WORDS, min_size=2, max_size=9),
    st.lists(WORDS, max_size=30),
    st.integers(5, 10),
)
def test_size_bound_pruning_agrees_with_brute_force(template, words, threshold_tenths):
    template_bigrams = set(pairwise(template))
    threshold = threshold_tenths / 10

    def compute_dice(start: int, end: int) -> float:
        bigrams = set(pairwise(words[start:end]))
        return (
            2 * len(bigrams & template_bigrams) / (len(bigrams) + len(template_bigrams))
        )

    matcher = LicenseMatcher(
        [Template("X", "permissive", "", " ".join(template))], threshold
    )
    matches = matcher.matches(" ".join(words))
    spans = [(start, end) for end in range(len(words) + 1) for start in range(end)]
    assert bool(matches) == any(compute_dice(*span) >= threshold for span in spans)
    assert all(
        match.dice == compute_dice(match.start, match.end) >= threshold
        for match in matches
    )


def test_selects_most_restrictive_grant_and_returns_null_for_edge_case_rows(spark):
    texts = {
        1: "All rights reserved. " + FULL_TEXTS["BSD-2-Clause"],
        2: f"Released under the MIT License. {prose(3, 60_000)} Licensed under CC BY-NC 4.0.",
        3: "All rights reserved.",
    }
    docs = [
        (doc_id, text, None, None) for doc_id, text in texts.items()
    ] + make_edge_case_documents()
    result = scan_licenses(
        add_conflicting_columns(create_df(spark, docs), "License", "dice")
    )
    expected = [
        (1, "BSD-2-Clause", 2),
        (2, "CC-BY-NC-4.0", 2),
        (3, "All-Rights-Reserved", 1),
    ]
    expected += [(doc[0], None, 0) for doc in make_edge_case_documents()]
    assert to_multiset(
        result.selectExpr("doc_id", "license", "size(matches)")
    ) == to_multiset(expected)
    assert scan_licenses(create_df(spark, [])).collect() == []


def test_query_matches_substring_search(spark, data_dir):
    notices = {
        "MIT": "under the MIT License",
        "Apache-2.0": "under the Apache License, Version 2.0",
        "GPL-3.0": "the GNU General Public License, version 3",
        "CC-BY-NC-4.0": "under CC BY-NC 4.0",
        "All-Rights-Reserved": "All rights reserved",
    }
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    texts = {doc["doc_id"]: " ".join(normalised_words(doc["text"])) for doc in docs}
    patterns = {
        name: " ".join(normalised_words(notice)) for name, notice in notices.items()
    }
    expected = {
        (doc_id, name)
        for doc_id, text in texts.items()
        for name in patterns
        if patterns[name] in text
    }
    rows = queries.document_licenses(spark, data_dir).collect()
    assert len(rows) == len(docs) and len(expected) > 20
    assert {
        (row.doc_id, match.license) for row in rows for match in row.matches
    } == expected
