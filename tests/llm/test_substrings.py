"""Test repeated passage removal against a brute-force sliding-window reference."""

import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from lapledger.llm import substrings, tasks
from lapledger.llm.corpus import save_blocks
from lapledger.llm.substrings import remove_repeated_passages
from lapledger.session import temporary_settings
from tests.llm.support import (
    create_df,
    make_document_rows,
    generate_prose,
    with_edge_case_rows,
    words,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def sliding_windows(tokens, length):
    return [
        tuple(tokens[start : start + length])
        for start in range(len(tokens) - length + 1)
    ]


def reference_substring_removal(rows, min_length, repeat_lengths):
    docs = [(math.inf if row[0] is None else row[0], words(row[1])) for row in rows]
    first_seen = {}
    for doc_id, tokens in docs:
        for start, window in enumerate(sliding_windows(tokens, min_length)):
            first_seen[window] = min(
                first_seen.get(window, (doc_id, start)), (doc_id, start)
            )
    counts = Counter(
        w
        for _, tokens in docs
        for n in repeat_lengths
        for w in sliding_windows(tokens, n)
    )
    for row, (doc_id, tokens) in zip(rows, docs):
        duplicate_starts = [
            s
            for s, w in enumerate(sliding_windows(tokens, min_length))
            if first_seen[w] < (doc_id, s)
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(min_length)
        }
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(tokens)
            if position not in removed_positions
        )
        matched_lengths = (
            n
            for n in repeat_lengths
            if any(counts[w] > 1 for w in sliding_windows(tokens, n))
        )
        yield row[0], deduplicated_text, len(tokens), len(removed_positions), max(
            matched_lengths, default=0
        )


@pytest.mark.parametrize(
    "length, lengths", [(20, [5, 10, 20, 40, 80]), (21, [21, 42, 84])]
)
def test_removal_matches_brute_force_across_blocks_and_shards(spark, length, lengths):
    passage = words(generate_prose(100, 60))
    overlapping_texts = [
        f"{generate_prose(n, 30)}\n{' '.join(passage[:n])}\t{generate_prose(-n, 9)}"
        for n in (19, 20, 21, 60)
    ]
    texts = [
        generate_prose(1, 50),
        *reversed(overlapping_texts),
        *overlapping_texts,
        "echo " * 70,
        "a b " * 15,
        generate_prose(2, 9000),
    ]
    rows = with_edge_case_rows(make_document_rows(texts))[::-1] + [
        (None, " ".join(passage), "en", "web")
    ]
    result_df = remove_repeated_passages(
        create_df(spark, rows), length, block_bytes=700, shard_windows=300
    )
    assert_same_rows(
        result_df.drop("removed"), reference_substring_removal(rows, length, lengths)
    )


def test_only_window_ids_and_flags_are_shuffled(spark, monkeypatch):
    shuffle_keys = []

    def spy_map_groups(*args):
        df = tasks.map_groups(*args)
        shuffle_keys.append(
            re.findall(r"Exchange hashpartitioning\((\w+)", get_physical_plan(df))
        )
        return df

    monkeypatch.setattr(substrings, "map_groups", spy_map_groups)
    remove_repeated_passages(
        create_df(spark, make_document_rows([generate_prose(3, 10)] * 2))
    )
    first_level_keys = [["shard"], ["block"]]
    second_level_keys = [["shard"], ["block", "shard"]]
    removal_keys = []
    assert shuffle_keys == [*first_level_keys, *second_level_keys, removal_keys]


def test_edge_case_rows_match_reference_after_shuffle_partitions_change(spark):
    rows = with_edge_case_rows(
        make_document_rows(
            [generate_prose(1, 25), generate_prose(2, 30), generate_prose(2, 30)]
        )
    )
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        result_df = remove_repeated_passages(create_df(spark, rows), block_bytes=100)
    assert_same_rows(
        result_df.drop("removed"), reference_substring_removal(rows, 20, [5, 10, 20])
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_save_blocks_writes_one_row_group_per_block(spark):
    blocks_df = spark.range(0, 40, numPartitions=1).selectExpr(
        "id AS block", "binary('x') AS docs"
    )
    footers = [
        pq.read_metadata(path) for path in save_blocks(blocks_df).rows.inputFiles()
    ]
    assert sum(footer.num_row_groups for footer in footers) == 40


def test_windows_do_not_cross_document_boundaries(spark):
    result_df = remove_repeated_passages(
        create_df(spark, make_document_rows([generate_prose(3, 10)] * 12)).coalesce(1)
    )
    assert (
        collect_rows(result_df.select("n_removed", "longest_repeat")) == [(0, 10)] * 12
    )


def test_reports_removed_spans(spark):
    rows = make_document_rows(["a b c", "x a b c y a b c"])
    result_df = remove_repeated_passages(create_df(spark, rows), 3).orderBy("doc_id")
    spans = [{"start": 1, "end": 4}, {"start": 5, "end": 8}]
    assert collect_rows(result_df.select("text", "removed")) == [
        ("a b c", []),
        ("x y", spans),
    ]


@pytest.mark.parametrize("texts", [[], [None, "", "few words"]])
def test_empty_table_and_texts_shorter_than_window(spark, texts):
    result_df = remove_repeated_passages(create_df(spark, make_document_rows(texts)))
    assert_same_rows(
        result_df.drop("removed"),
        reference_substring_removal(make_document_rows(texts), 20, []),
    )
