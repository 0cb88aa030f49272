"""Test perplexity against the Kneser-Ney recursion, and filtering of synthetic low-quality text."""

import math
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from lapledger.llm.kneser_ney import train_language_model
from lapledger.llm.perplexity import classify_by_perplexity, filter_trusted_documents
from tests.llm.support import (
    create_df,
    make_document_rows,
    generate_prose,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, collect_rows


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            count_of_counts = Counter(counts.values())
            self.discounts[n] = [
                0,
                *(self.discount(k, count_of_counts) for k in (1, 2, 3)),
            ]
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        symbols = ("<s>",) * (self.order - 1) + (*(text or "").encode(), "</s>")
        return [
            symbols[i : i + self.order] for i in range(len(symbols) - self.order + 1)
        ]

    @staticmethod
    def discount(k, n):
        if not (n[k] and n[1] + n[2]):
            return k / 2
        estimate = k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
        return estimate if 0 < estimate < k else k / 2

    @cache
    def probability(self, ngram):
        lower_order_prob = self.probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        if not (next_counts := self.followers.get(ngram[:-1])):
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = next_counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(c, 3)] for c in next_counts.values())
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(next_counts.values())

    def perplexity(self, text):
        log_probs = [math.log(self.probability(ngram)) for ngram in self.grams(text)]
        return math.exp(-sum(log_probs) / len(log_probs)) if text else None


@pytest.mark.parametrize("order", [1, 5])
def test_sharded_perplexities_match_reference_model(spark, order):
    trusted_rows = make_document_rows(
        [*(generate_prose(seed, 150) for seed in range(8)), None]
    )
    trusted_rows += [
        (50, "ein kleiner Text über Größen", "de", "web"),
        (51, generate_prose(9, 40), None, None),
    ]
    unseen_rows = [(60, "Größe", "de", None), (61, "ei mallia", "fi", None)]
    rows = with_edge_case_rows(
        [*trusted_rows[:3], *unseen_rows, (62, generate_prose(20, 9000), "en", "web")]
    )
    languages = ("en", "de", "fi", None)
    reference_models = {
        lang: ReferenceModel([row[1] for row in trusted_rows if row[2] == lang], order)
        for lang in languages
    }
    model = train_language_model(create_df(spark, trusted_rows), order)
    result_df = classify_by_perplexity(
        create_df(spark, rows), model, shard_grams=20 * order**3
    )
    expected = [
        (doc_id, lang, reference_models[lang].perplexity(text))
        for doc_id, text, lang, _ in rows
    ]
    assert_same_rows(
        result_df.select("doc_id", "lang", "perplexity"), expected, tolerance=1e-4
    )
    assert collect_rows(result_df.filter("perplexity IS NULL AND kept")) == []


def test_classification_uses_per_language_quantiles(spark):
    # Synthetic, deliberately corrupted text. Uppercase is the norm in the "up" language.
    corrupted_texts = [
        generate_prose(40, 80).upper(),
        *[generate_prose(41, 80).replace(" ", " | ")] * 11,
    ]
    texts = [*(generate_prose(seed, 600) for seed in range(38)), *corrupted_texts]
    rows = make_document_rows(texts) + [
        (50 + i, text.swapcase(), "up", None) for i, text in enumerate(texts)
    ]
    docs_df = create_df(spark, rows)
    result_df = classify_by_perplexity(
        docs_df, train_language_model(docs_df.filter("doc_id % 50 < 19"), 3)
    )
    expected_rejected = [(doc_id,) for doc_id in range(100) if doc_id % 50 >= 38]
    assert_same_rows(result_df.filter("NOT kept").select("doc_id"), expected_rejected)
    bucket_counts_df = result_df.filter("doc_id < 40").groupBy("bucket").count()
    assert_same_rows(bucket_counts_df, [("head", 10), ("middle", 20), ("tail", 10)])


def test_rejects_corrupted_third_of_language_without_shifting_thresholds(spark):
    clean_texts = [generate_prose(seed, 300) for seed in range(40)]
    # Synthetic, deliberately corrupted text.
    corrupted_texts = [generate_prose(seed, 300).upper() for seed in range(40, 60)]
    model = train_language_model(
        create_df(spark, make_document_rows(clean_texts[:20])), 3
    )
    baseline_df = classify_by_perplexity(
        create_df(spark, make_document_rows(clean_texts)), model
    )
    mixed_df = classify_by_perplexity(
        create_df(spark, make_document_rows([*clean_texts, *corrupted_texts])), model
    )
    expected = collect_rows(baseline_df.select("doc_id", "threshold"))
    assert_same_rows(mixed_df.filter("kept").select("doc_id", "threshold"), expected)


def test_thresholds_are_calibrated_on_held_out_trusted_texts(spark):
    texts = [generate_prose(seed, 100) for seed in range(12)]
    trusted_df = create_df(spark, make_document_rows([*texts, *[texts[0]] * 12]))
    fold_by_text = dict(
        collect_rows(trusted_df.select("text", F.pmod(F.xxhash64("text"), 2)))
    )
    out_of_fold_models = [
        ReferenceModel([text for text in texts if fold_by_text[text] != fold], 2)
        for fold in (0, 1)
    ]
    log_perplexities = [
        math.log2(out_of_fold_models[fold_by_text[text]].perplexity(text))
        for text in texts
    ]
    # With 12 samples, the quartiles have ranks 3 and 9, with a standard error of 1.5.
    low = sorted(log_perplexities)[1]
    high = sorted(log_perplexities)[10]
    docs_df = create_df(spark, [(0, "a" * 255, "en", None), (1, "a" * 255, "fi", None)])
    result_df = classify_by_perplexity(docs_df, train_language_model(trusted_df, 2))
    expected = [("en", 2 ** (high + 5 * (high - low) + 1), False), ("fi", 512.0, True)]
    assert_same_rows(
        result_df.select("lang", "threshold", "kept"), expected, tolerance=1e-3
    )


def test_only_documents_without_any_bad_label_are_trusted(spark):
    labels = [
        (0, 1, 0),
        (0, 1, None),
        (1, 1, 1),
        (2, 0, 0),
        (3, None, 0),
        (4, 1, 0),
        (4, 0, 0),
    ]
    labels = create_df(
        spark, [*labels, (None, 1, 0)], "doc_id bigint, quality int, toxic int"
    )
    trusted_df = filter_trusted_documents(
        create_df(spark, make_document_rows(list("abcdef"))), labels
    )
    assert collect_rows(trusted_df.select("text")) == [("a",)]


def test_empty_table(spark):
    docs_df = create_df(spark, [])
    assert (
        classify_by_perplexity(docs_df, train_language_model(docs_df, 2)).count() == 0
    )
