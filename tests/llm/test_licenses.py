"""Test the license scan against brute-force rule matching and pairwise suppression."""

import random
import re

from lapledger.llm.license_rules import RULES, Rule
from lapledger.llm.licenses import scan_licenses
from tests.llm.support import (
    create_df,
    make_document_rows,
    generate_prose,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows

NOTICES = {
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "the Apache License,\n# Version 2.0; or the MIT\tLICENSE": ["apache-2.0", "mit"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GNU General Public License as published by the Free Software Foundation, either version 3": [
        "gpl-3.0"
    ],
    "SPDX-License-Identifier: MIT": ["mit"],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "© 2020 Somebody. Tous droits réservés.": ["copyright", "proprietary"],
    "This is not released under the MIT License.": [],
    "submit license, ÉMIT license, mit licenses, mit license": [],
}


def reference_detections(text, rules):
    tokens = re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", text or "")
    normalized = "".join(f"{word} " for word in tokens).encode().lower().decode()
    matches = sorted(
        (
            normalized.count(" ", 0, m.start()),
            -normalized.count(" ", 0, m.end()),
            -rule.priority,
            rule_index,
        )
        for rule_index, rule in enumerate(rules)
        for m in re.finditer(f"(?<![^ ])(?:{rule.pattern}) ", normalized, re.ASCII)
    )
    matches = [
        (start, -end, -priority, rule_index)
        for start, end, priority, rule_index in matches
    ]
    for i, (start, end, priority, rule_index) in enumerate(matches):
        overlaps_higher_priority = any(
            p > priority and s < end and start < e for s, e, p, _ in matches
        )
        is_contained = any(p == priority and e >= end for _, e, p, _ in matches[:i])
        yield len(
            tokens
        ), start, end, rule_index, overlaps_higher_priority or is_contained


def assert_matches_reference_scan(spark, rows, rules):
    scanned_df = scan_licenses(create_df(spark, rows), rules)
    assert scanned_df.count() == len(rows)
    detections_df = scanned_df.selectExpr("doc_id", "n_words", "inline(detections)")
    expected = [
        (row[0], *detection)
        for row in rows
        for detection in reference_detections(row[1], rules)
    ]
    assert_same_rows(detections_df.drop("label", "priority", "confidence"), expected)


def test_notices_get_their_most_specific_labels(spark):
    scanned_df = scan_licenses(create_df(spark, make_document_rows(list(NOTICES))))
    assert not re.search("Exchange|EvalPython|InArrow", get_physical_plan(scanned_df))
    actual = collect_rows(scanned_df.orderBy("doc_id").select("labels", "score"))
    assert [labels for labels, _ in actual] == list(NOTICES.values())
    assert all(0 < score <= 1 if labels else score == 0 for labels, score in actual)


def test_prefilter_and_sweeps_match_brute_force(spark):
    phrases = [rule.pattern for rule in RULES if re.fullmatch(r"[\w ]+", rule.pattern)]
    texts = [*NOTICES, " ".join(phrases), f"{generate_prose(1, 3000)} cc by " * 2]
    assert_matches_reference_scan(
        spark, with_edge_case_rows(make_document_rows(texts)), RULES
    )


def test_suppression_among_densely_overlapping_rules(spark):
    rng = random.Random(3)
    patterns = [" ".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(14)]
    rules = [Rule("x", p[0], p, len(p) // 3 + rng.randint(0, 1), 0.5) for p in patterns]
    texts = [" ".join(rng.choices("abc", k=n)) for n in range(40)]
    assert_matches_reference_scan(spark, make_document_rows(texts), rules)


def test_every_pattern_branch_requires_rule_keyword():
    assert len(RULES) > 250
    for rule in RULES:
        required_pattern = re.sub(r"\([^()]*\)\??", " ", rule.pattern)
        assert all(
            rule.keyword in branch.split() for branch in required_pattern.split("|")
        ), rule


def test_handles_notice_only_text_and_empty_table(spark):
    scanned_df = scan_licenses(
        create_df(spark, make_document_rows(["CC BY-SA. " * 20_000]))
    )
    assert collect_rows(scanned_df.selectExpr("size(detections)", "labels")) == [
        (40_000, ["cc-by-sa"])
    ]
    assert scan_licenses(create_df(spark, [])).count() == 0
