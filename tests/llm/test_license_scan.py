"""Tests for the license scan: example notices, base-phrase parity with SQL, and rule correctness."""

import random
import re

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st

from basketflow.llm import jobs
from basketflow.llm.jobs_sql import LICENSE_BASE_PHRASES
from basketflow.llm.license_rules import NAME, RULES, TAG, LicenseRule
from basketflow.llm.license_scan import SWEEP_CHUNK_SIZES, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
)
from tests.support import sample_dir

NOTICES = {
    "Released under the MIT License.": "mit",
    "// SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
    "Licensed under the Apache License, Version 2.0. All rights reserved.": "all-rights-reserved,apache",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "CC BY-NC-SA 3.0, except for the photo (CC BY 4.0)": "cc-by,cc-by-nc-sa",
    "See https://creativecommons.org/licenses/by-nd/4.0/": "cc-by-nd",
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": "cc-by-nc-nd",
    "the GNU Lesser General Public Licence": "lgpl",
    "the GNU Affero General Public License": "agpl,gpl",
    "under the new BSD license": "bsd-3-clause",
    "TOUS DROITS RÉSERVÉS": "all-rights-reserved",
    "Er kommt mit dem Apache; submit license plates to the general public.": "",
    "mit licenses, mité license, MİT LICENSE": "",
    "License: MIT": "mit",
}


def test_labels_license_notices_without_false_positives(spark):
    rows = collect_by_id(scan_licenses(create_documents_df(spark, enumerate(NOTICES))))
    assert {text: rows[doc_id].labels for doc_id, text in enumerate(NOTICES)} == NOTICES
    assert [rows[doc_id].score for doc_id in (0, 1, 11)] == [0.7, 1.0, 0.0]
    assert list(map(tuple, rows[4].detections)) == [
        (0, 6, NAME, "cc-by-nc-sa"),
        (10, 14, NAME, "cc-by"),
    ]


def test_resolves_overlaps_by_containment_then_priority_then_order(spark):
    rules = [
        LicenseRule("inner", TAG, "b", "b"),
        LicenseRule("outer", NAME, "a", "a b c"),
        LicenseRule("same span, later rule", NAME, "a", "a b c"),
        LicenseRule("stronger", TAG, "d", "c d"),
        LicenseRule("no stronger", NAME, "e", "c e"),
        LicenseRule("never woken", TAG, "absent", "a b c"),
    ]
    rows = collect_by_id(
        scan_licenses(
            create_documents_df(
                spark, enumerate(["a b c", "a b c d", "a b c e", "a b c b"])
            ),
            rules,
        )
    )
    assert [rows[doc_id].labels for doc_id in range(4)] == [
        "outer",
        "stronger",
        "outer",
        "inner,outer",
    ]


def test_handles_edge_case_rows_without_python_udfs_or_shuffles(spark):
    long_text = f"MIT\nlicense {generate_text(0, 100_000)} " + "apache_LICENSE " * 2000
    findings = scan_licenses(
        create_documents_df(
            spark, [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (0, None)]
        )
    )
    rows = findings.collect()
    assert rows[0] == rows[-1] == (0, 0, 0, None, None, "", "", 0.0, [])
    assert rows[-2][:7] == (None, 104_002, 2001, 0, 104_000, "apache,mit", "apache,mit")
    assert not re.search(
        "Python|Exchange", findings._jdf.queryExecution().executedPlan().toString()
    )
    assert scan_licenses(create_documents_df(spark, [])).collect() == []


def test_every_rule_pattern_contains_its_keywords():
    assert len(set(RULES)) == len(RULES) > 200
    for rule in RULES:
        assert re.compile(rule.regex).groups == 0 and "<" not in rule.regex
        for keyword in rule.keywords.split():
            contains_keyword = keyword in rule.regex or keyword in rule.regex.replace(
                " ?", ""
            )
            assert contains_keyword or re.fullmatch(rule.regex, keyword), rule


def generate_matching_texts(rule):
    """Generate example texts that match the rule's regex."""
    examples = set()

    @settings(max_examples=12, derandomize=True, deadline=None)
    @given(st.from_regex(rule.regex, fullmatch=True))
    def collect_example(text):
        examples.add(text)

    collect_example()
    return sorted(text for text in examples if "  " not in text)


def detect_without_keyword_filter(text, patterns):
    """Match every rule against space-separated words, skipping the keyword filter, and resolve overlaps."""
    padded_text = f" {text} "
    candidates = []
    detections = []
    word_index_by_offset = {
        space.start(): i for i, space in enumerate(re.finditer(" ", padded_text))
    }
    for rule, pattern in patterns.items():
        for match in pattern.finditer(padded_text):
            candidates.append(
                (
                    word_index_by_offset[match.start()],
                    word_index_by_offset[match.end()],
                    rule.priority,
                    rule.label,
                )
            )
    for start, end, priority, label in sorted(
        candidates, key=lambda span: (span[0], -span[1], -span[2])
    ):
        if not detections or start >= detections[-1][1]:
            detections.append((start, end, priority, label))
        elif end > detections[-1][1] and priority > detections[-1][2]:
            detections[-1] = start, end, priority, label
    return detections


def test_every_rule_emits_its_label_and_keyword_filter_drops_no_matches(spark):
    notices = [
        (rule.label, text) for rule in RULES for text in generate_matching_texts(rule)
    ]
    rng = random.Random(0)
    texts = [text for _, text in notices]
    texts += [" ".join(rng.sample(texts, 6)) for _ in range(100)]
    rows = collect_by_id(scan_licenses(create_documents_df(spark, enumerate(texts))))
    assert [
        notice
        for doc_id, notice in enumerate(notices)
        if notice[0] not in rows[doc_id].labels.split(",")
    ] == []
    patterns = {rule: re.compile(f" (?:{rule.regex})(?= )") for rule in RULES}
    for doc_id, text in enumerate(texts):
        assert list(
            map(tuple, rows[doc_id].detections)
        ) == detect_without_keyword_filter(text, patterns), text


def test_resolves_overlaps_in_text_with_over_100k_matches(spark):
    rules = [
        LicenseRule("pair", NAME, "a", "a b"),
        LicenseRule("stronger", TAG, "b", "b [ac]"),
        LicenseRule("single", NAME, "c", "c"),
    ]
    text = " ".join(random.Random(1).choices("abc", k=200_000))
    expected = detect_without_keyword_filter(
        text, {rule: re.compile(f" (?:{rule.regex})(?= )") for rule in rules}
    )
    assert (
        list(
            map(
                tuple,
                scan_licenses(create_documents_df(spark, [(1, text)]), rules)
                .first()
                .detections,
            )
        )
        == expected
    )
    assert len(expected) > 10 * max(SWEEP_CHUNK_SIZES)


def test_base_columns_match_reference_sql(spark):
    documents = duckdb.read_parquet(f"{sample_dir('sf0.01')}/documents.parquet")
    expected = documents.query("documents", LICENSE_BASE_PHRASES)
    actual = (
        jobs.license_findings(spark, sample_dir("sf0.01"))
        .select(expected.columns)
        .collect()
    )
    assert sorted(map(tuple, actual)) == sorted(expected.fetchall()) and any(
        row.n_base for row in actual
    )
