"""Test operators with production settings on the sample corpus against Python references."""

import re
import struct
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate

import duckdb
import pyarrow.parquet as pq
import pytest

from lapledger.llm import queries
from lapledger.llm.__main__ import main
from lapledger.sources.tables import table_path
from lapledger.sql_statements import load_statement
from tests.llm.support import words
from tests.llm.test_chat import messages_of
from tests.llm.test_packing import tokenizer_pair
from tests.llm.test_quality_rules import reference_counts
from tests.llm.test_simhash import (
    find_close_pairs,
    find_connected_components,
    reference_fingerprint,
)
from tests.llm.test_substrings import reference_substring_removal
from tests.support import assert_same_rows, losing_shuffle_output, collect_rows

LICENSE_NAMES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}


def read_stored_rows(data_dir, table_name, *columns):
    return collect_rows(
        pq.read_table(table_path(data_dir, table_name), columns=list(columns))
    )


def digest(text):
    return sha256(text.encode()).hexdigest()


def compute_retention_rates(verdicts, data_dir):
    """Return the retention rates of documents labelled bad and good, in that order."""
    labels = read_stored_rows(data_dir, "labels", "doc_id", "quality")
    flags_by_label = (
        [verdicts[doc_id] for doc_id, label in labels if label == quality]
        for quality in (0, 1)
    )
    return [sum(keep_flags) / len(keep_flags) for keep_flags in flags_by_label]


@pytest.fixture(scope="module")
def texts(sample_source):
    return dict(read_stored_rows(sample_source, "documents", "doc_id", "text"))


def test_simhash_groups(spark, sample_source, texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    min_doc_ids = {
        fingerprint: doc_id
        for doc_id, fingerprint in sorted(fingerprints.items(), reverse=True)
    }
    groups = find_connected_components(min_doc_ids, find_close_pairs(min_doc_ids, 3))
    expected = [
        (
            doc_id,
            f"{fingerprint % 2**64:016x}",
            min(map(min_doc_ids.get, groups[fingerprint])),
        )
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert len(min_doc_ids) < len(texts)
    assert_same_rows(queries.simhash_groups(spark, sample_source), expected)


def test_source_mix(spark, sample_source, texts):
    usage = queries.source_mix(spark, sample_source).collect()
    assert {row.doc_id: row.size for row in usage} == {
        doc_id: len(words(text)) for doc_id, text in texts.items()
    }
    assert all(row.taken in (0, row.size, 2 * row.size) for row in usage)
    targets = {row.source: row.target for row in usage}
    sampled_words = Counter()
    for row in usage:
        sampled_words[row.source] += row.taken
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in usage))
    assert dict(sampled_words) == pytest.approx(targets, rel=0.02)


def test_license_labels(spark, sample_source, texts):
    def scan_base_licenses(text):
        tokens = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        matches = [
            (start, label)
            for label, name in LICENSE_NAMES.items()
            for phrase in [name.encode().split()]
            for start in range(len(tokens))
            if tokens[start : start + len(phrase)] == phrase
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        start_bounds = min(starts, default=None), max(starts, default=None)
        return len(tokens), len(matches), *start_bounds, ",".join(labels)

    actual = queries.license_labels(spark, sample_source).collect()
    assert {row.doc_id: row[1:6] for row in actual} == {
        doc_id: scan_base_licenses(text) for doc_id, text in texts.items()
    }
    assert all(
        {*row.base_labels.split(",")} <= {"", *row.labels.split(",")} for row in actual
    )
    assert all((0 < row.score <= 1) == bool(row.labels) for row in actual)


def test_repeated_passages(spark, sample_source, texts):
    reference_rows = reference_substring_removal(list(texts.items()), 20, [])
    expected = [
        (doc_id, n_words, n_removed, digest(text))
        for doc_id, text, n_words, n_removed, _ in reference_rows
    ]
    result_df = queries.repeated_passages(spark, sample_source)
    assert_same_rows(result_df.drop("longest_repeat"), expected)


def test_packed_sequences(spark, sample_source, texts):
    pieces = queries.packed_sequences(spark, sample_source).orderBy("offset").collect()
    encode = tokenizer_pair()[0].encode
    ids_by_doc = {
        doc_id: [*encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }
    sequences = defaultdict(list)
    token_counts = Counter()
    for piece in pieces:
        contents = ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(
            struct.pack(f"<{piece.length}I", *contents)
        )
        sequences[piece.sequence_id].append(piece)
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    for contents in sequences.values():
        *offsets, end = accumulate((piece.length for piece in contents), initial=0)
        assert [piece.offset for piece in contents] == offsets and end <= 2048
    assert len(sequences) <= 1.005 * token_counts.total() / 2048 + 1


def test_quality_verdicts(spark, sample_source, texts):
    actual = queries.quality_verdicts(spark, sample_source).collect()
    assert {row.doc_id: row[1:7] for row in actual} == {
        doc_id: reference_counts(text) for doc_id, text in texts.items()
    }
    bad_retention, good_retention = compute_retention_rates(
        {row.doc_id: row.kept for row in actual}, sample_source
    )
    assert bad_retention < 0.15 and good_retention > 0.95


def test_formatted_chats(spark, sample_source):
    expected_words = defaultdict(list)
    turns = read_stored_rows(sample_source, "conversations", "conv_id", "turn", "text")
    for conv_id, _, text in sorted(turns):
        expected_words[conv_id] += text.split()
    rendered_words = {
        row.conv_id: " ".join(text for _, text in messages_of([row])).split()
        for row in queries.formatted_chats(spark, sample_source).collect()
    }
    assert rendered_words == expected_words


def test_nearest_vectors(spark, sample_source):
    with duckdb.connect() as connection:
        connection.register(
            "embeddings", pq.read_table(table_path(sample_source, "embeddings"))
        )
        expected = connection.sql(load_statement(queries.nearest_vectors)).fetchall()
    assert_same_rows(queries.nearest_vectors(spark, sample_source), expected)


def test_perplexity_verdicts_on_held_out_labels(spark, sample_source, tmp_path):
    labels = pq.read_table(table_path(sample_source, "labels"))
    train_dir = tmp_path / "seen"
    held_out_dir = tmp_path / "held-out"
    for split_dir, split_labels in (
        (train_dir, labels[::2]),
        (held_out_dir, labels[1::2]),
    ):
        split_dir.mkdir()
        pq.write_table(split_labels, table_path(split_dir, "labels"))
    (train_dir / "documents.parquet").symlink_to(table_path(sample_source, "documents"))
    verdicts = dict(
        collect_rows(
            queries.perplexity_verdicts(spark, str(train_dir)).select("doc_id", "kept")
        )
    )
    bad_retention, good_retention = compute_retention_rates(verdicts, held_out_dir)
    assert bad_retention < 0.4 and good_retention > 0.97


@pytest.mark.parametrize("check", [test_repeated_passages, test_packed_sequences])
def test_queries_recover_from_shuffle_output_loss(spark, sample_source, texts, check):
    with losing_shuffle_output(spark, every_seconds=1.5):
        check(spark, sample_source, texts)


def test_cli_writes_query_result(spark, sample_source, texts, tmp_path):
    main(["license_labels", sample_source, str(tmp_path / "labels")])
    assert pq.read_table(tmp_path / "labels").num_rows == len(texts)
