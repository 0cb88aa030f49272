"""Test source targets, exact quotas and determinism of the training mix."""

from collections import Counter

import pytest

from lapledger.llm import mixing
from lapledger.llm.queries import build_training_mix
from tests.llm.support import create_df, with_edge_case_rows, words
from tests.support import collect_rows


def make_corpus(**docs_per_source):
    sources = [
        source for source, count in docs_per_source.items() for _ in range(count)
    ]
    return [(i, "w " * 9 + str(i), "en", source) for i, source in enumerate(sources)]


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # 1,500 words are split by weights 3, 1, 2, 3. Capping Z at 100 pushes b above its cap of 400.
    rows = [
        (*row[:3], row[3].strip("_") or None)
        for row in make_corpus(Z=5, a=35, b=20, _=40)
    ]
    usage = build_training_mix(create_df(spark, rows)).usage().collect()
    targets = {row.source: row.target for row in usage}
    assert targets == pytest.approx({"Z": 100, "a": 250, "b": 400, None: 750})
    for source, target in targets.items():
        assert sum(row.taken for row in usage if row.source == source) == pytest.approx(
            target
        )


def test_documents_match_usage_regardless_of_partitioning(spark):
    rows = with_edge_case_rows(
        [*make_corpus(web=150, news=60, code=5), (800, "long " * 3000, "en", "web")]
    )
    weights = [
        ("web", 1.0),
        ("news", 2.0),
        (None, 1.0),
        ("absent", 9.0),
        ("code", None),
    ]
    weights = spark.createDataFrame(weights, "source string, weight double")

    def build_mix(docs_df):
        return mixing.Mix(
            docs_df, weights, 1.2, max_epochs=3, block_words=16, shard_blocks=40
        )

    mix = build_mix(create_df(spark, rows))
    usage = mix.usage().collect()
    mixed_rows = mix.documents().collect()
    assert Counter((u.doc_id, u.size) for u in usage) == Counter(
        (row[0], len(words(row[1]))) for row in rows
    )
    for source in ("web", "news", "code", None):
        source_usage = [u for u in usage if u.source == source]
        assert (
            abs(sum(u.taken for u in source_usage) - source_usage[0].target)
            <= max(u.size for u in source_usage) / 2
        )
    assert all(u.taken == u.size * len(u.shards) <= 3 * u.size for u in usage)
    assert not any(u.taken for u in usage if u.source == "code")
    shard_assignments = Counter((row.doc.doc_id, row.shard) for row in mixed_rows)
    assert shard_assignments == Counter(
        (u.doc_id, shard) for u in usage for shard in u.shards
    )
    assert {row.doc.shard for row in mixed_rows} == {"extra"}

    repartitioned_rows = (
        build_mix(create_df(spark, rows[::-1]).repartition(5)).documents().collect()
    )
    assert sorted(repartitioned_rows, key=lambda row: row.shard) == sorted(
        mixed_rows, key=lambda row: row.shard
    )


def test_source_meets_target_despite_very_long_document(spark):
    rows = [
        (n, "w " * (1000 if n % 101 == 0 else 10), "en", str(n // 101))
        for n in range(606)
    ]
    weights_df = spark.range(6).selectExpr("string(id) AS source", "1 AS weight")
    usage_df = mixing.Mix(create_df(spark, rows), weights_df, size_factor=0.6).usage()
    assert {
        taken for _, taken in collect_rows(usage_df.groupBy("source").sum("taken"))
    } == {1200}


def test_shard_assignment_meets_quotas_with_hypergeometric_variance(spark):
    quotas = {"hot": 6000, "small": 7, None: 3000, "none": 0}
    quotas_df = spark.createDataFrame(
        list(quotas.items()), "source string, quota bigint"
    )
    assignments = collect_rows(
        mixing.assign_blocks_to_shards(quotas_df, 9007, shard_blocks=90, seed=3)
    )
    assert Counter(row[:2] for row in assignments) == Counter(
        (source, block) for source, quota in quotas.items() for block in range(quota)
    )
    assert Counter(shard for *_, shard in assignments) == {
        **dict.fromkeys(range(100), 90),
        100: 7,
    }
    hot_counts = Counter(
        shard for source, _, shard in assignments if source == "hot" and shard < 100
    )
    # The hypergeometric distribution has mean 60 and variance 19.8 here.
    assert 12 < sum((count - 60) ** 2 for count in hot_counts.values()) / 100 < 30


def test_empty_table(spark):
    mix = build_training_mix(create_df(spark, []))
    assert mix.usage().count() == mix.documents().count() == 0
