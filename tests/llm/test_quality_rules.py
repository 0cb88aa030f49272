"""Test quality metrics against a Python reference, and filtering of synthetic low-quality text."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lapledger.llm import quality_rules
from tests.llm.support import (
    create_df,
    make_document_rows,
    generate_prose,
    with_edge_case_rows,
    words,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows

CLEAN_TEXTS = [generate_prose(seed, 12 + 9 * seed) for seed in range(40)]

# Synthetic, deliberately corrupted text.
LOW_QUALITY_TEXTS = [
    generate_prose(50, 200).upper(),
    generate_prose(51, 200).replace(" ", "$$$ "),
    " ".join(word for word in words(generate_prose(52, 400)) if len(word) > 5),
    "spam " * 30_000,
]


def reference_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    failed = len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens)
    n_symbols, n_duplicate_lines = len(re.findall("[#*$%&|<>]", text or "")), len(
        lines
    ) - len(set(lines))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def run_quality_rules(spark, rows):
    docs_df = create_df(spark, rows)
    return quality_rules.evaluate_quality(
        docs_df, quality_rules.fit_reference_profiles(docs_df)
    )


def test_counts_match_python_reference(spark):
    boundary_texts = [f"v w x y z {generate_prose(7, n)} v w x y z" for n in (39, 40)]
    rows = with_edge_case_rows(
        make_document_rows(
            [
                *CLEAN_TEXTS[:9],
                *LOW_QUALITY_TEXTS,
                *boundary_texts,
                "a " * 6,
                "<a|b> " * 5,
            ]
        )
    )
    result_df = run_quality_rules(spark, rows)
    assert "Python" not in get_physical_plan(result_df).replace("PythonRDD", "")
    counts_df = result_df.drop("kept", "char_distance", "word_distance")
    assert_same_rows(counts_df, [(row[0], *reference_counts(row[1])) for row in rows])


def test_keeps_only_clean_text_when_a_third_of_rows_are_duplicate_spam(spark):
    docs_df = create_df(
        spark,
        make_document_rows([*CLEAN_TEXTS, *LOW_QUALITY_TEXTS, *["buy now " * 40] * 22]),
    )
    filtered_df = quality_rules.drop_poor_quality(
        docs_df, quality_rules.fit_reference_profiles(docs_df)
    )
    assert filtered_df.columns == docs_df.columns
    assert sorted(row[0] for row in collect_rows(filtered_df)) == list(
        range(len(CLEAN_TEXTS))
    )


def test_keeps_only_clean_text_when_a_third_of_rows_are_near_duplicate_spam(spark):
    near_duplicates = [f"{'best cheap deals of the day ' * 10}{i}" for i in range(22)]
    docs_df = create_df(
        spark, make_document_rows([*CLEAN_TEXTS, *near_duplicates, "one", "Two words"])
    )
    filtered_df = quality_rules.drop_poor_quality(
        docs_df, quality_rules.fit_reference_profiles(docs_df)
    )
    assert sorted(row[0] for row in collect_rows(filtered_df)) == list(
        range(len(CLEAN_TEXTS))
    )


@pytest.mark.parametrize("kind", ["exact", "edited", "repetitive"])
def test_large_duplicate_group_does_not_skew_language_profile(spark, kind):
    # Synthetic, deliberately corrupted text.
    uppercase_words = words(generate_prose(60, 200).upper())
    duplicates = {
        "exact": [" ".join(uppercase_words)] * 60,
        "edited": [
            " ".join([*uppercase_words[: 3 * n], str(n), *uppercase_words[3 * n + 1 :]])
            for n in range(60)
        ],
        "repetitive": [f"{'SPAM ' * 80}{n}" for n in range(60)],
    }[kind]
    vowel_by_lang = {"en": "e", "de": "ä", "fr": "é"}
    clean_records = [
        (text.replace("e", vowel), lang)
        for lang, vowel in vowel_by_lang.items()
        for text in CLEAN_TEXTS
    ]
    records = [*clean_records, *((text, "de") for text in duplicates)]
    result_df = run_quality_rules(
        spark, [(doc_id, *record, "web") for doc_id, record in enumerate(records)]
    )
    assert sorted(row[0] for row in collect_rows(result_df.filter("kept"))) == list(
        range(len(clean_records))
    )


def test_fitted_documents_are_not_rescanned_and_match_fresh_evaluation(spark, tmp_path):
    rows = with_edge_case_rows(
        make_document_rows(
            [
                *CLEAN_TEXTS[:20],
                *LOW_QUALITY_TEXTS[:3],
                *[f"{CLEAN_TEXTS[9]}\n{CLEAN_TEXTS[9]}"] * 2,
            ]
        )
    )
    rows += [(70, "a " * 12, None, None), (71, None, "a " * 12, None)]
    create_df(spark, rows).write.parquet(str(tmp_path / "documents"))
    docs_df = spark.read.parquet(str(tmp_path / "documents"))
    profiles = quality_rules.fit_reference_profiles(docs_df)
    result_df = quality_rules.evaluate_quality(docs_df, profiles)
    assert not set(result_df.inputFiles()) & set(docs_df.inputFiles())
    assert_same_rows(
        result_df,
        collect_rows(quality_rules.evaluate_quality(create_df(spark, rows), profiles)),
    )


def test_distances_are_null_for_short_text_or_missing_profile(spark):
    profiles = quality_rules.fit_reference_profiles(
        create_df(spark, make_document_rows(CLEAN_TEXTS))
    )
    rows = [
        (0, "A B C D E F G H I J", "en", None),
        (1, LOW_QUALITY_TEXTS[0], "fi", None),
    ]
    result_df = quality_rules.evaluate_quality(create_df(spark, rows), profiles)
    verdicts_df = result_df.select("kept", "char_distance", "word_distance")
    assert collect_rows(verdicts_df) == [(True, None, None)] * 2


@pytest.mark.parametrize(
    "left, right, distance",
    [
        ([0.3, 0.7], [0.3, 0.7], 0),
        ([1.0, 0.0], [0.0, 1.0], 1),
        ([1.0, 0.0], [0.5, 0.5], 0.557923),
    ],
)
def test_jensen_shannon_distance(spark, left, right, distance):
    result_df = spark.range(1).select(
        quality_rules.jensen_shannon_distance(F.lit(left), F.lit(right))
    )
    assert result_df.first()[0] == pytest.approx(distance, abs=1e-6)


def test_empty_table(spark):
    assert run_quality_rules(spark, []).count() == 0
