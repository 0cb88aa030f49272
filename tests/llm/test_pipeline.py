"""Test the document-to-sequence pipeline stages on synthetic documents with injected defects."""

from collections import Counter

import pytest

import corpus_pipeline
from lapledger.scratch import materialize
from tests.llm.support import (
    create_df,
    make_document_rows,
    generate_prose,
    with_edge_case_rows,
)
from tests.llm.test_packing import tokenizer_pair

CLEAN_TEXTS = [generate_prose(seed, 300) for seed in range(20)]
NEAR_COPY, COPY, SHOUTING, PRIVATE, LONG = range(20, 25)

# The email address is synthetic, and the all-uppercase text is deliberately corrupted.
ROWS = with_edge_case_rows(
    make_document_rows(
        [
            *CLEAN_TEXTS,
            CLEAN_TEXTS[2].replace(". ", ".\n") + " more",
            CLEAN_TEXTS[3],
            generate_prose(30, 300).upper(),
            f"{generate_prose(31, 200)} ana@mail.example.com {generate_prose(32, 50)}",
            generate_prose(33, 20_000),
        ]
    )
)
STAGES = dict(corpus_pipeline.STAGES)


def count_doc_ids(rows):
    return Counter(row.doc_id for row in rows)


def test_each_stage_processes_previous_stage_output(spark):
    docs_df = create_df(spark, ROWS).selectExpr("*", "0L AS n_chars")
    outputs = []
    columns = docs_df.columns
    for stage in STAGES.values():
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, ""))
        outputs.append(docs_df.collect())
    filtered, deduplicated, redacted, mixed, pieces = outputs

    assert count_doc_ids(filtered) == Counter(
        [*range(20), 0, 1, NEAR_COPY, COPY, PRIVATE, LONG, None]
    )
    assert count_doc_ids(deduplicated) == Counter([*range(20), 1, PRIVATE, LONG, None])
    expected = Counter(
        row.text.replace("ana@mail.example.com", "[EMAIL]") for row in deduplicated
    )
    assert Counter(row.text for row in redacted) == expected
    assert all(row.n_chars == len(row.text) for row in redacted)
    assert set(mixed) == set(redacted) and set(Counter(mixed).values()) == {1, 2}

    remaining_tokens = Counter()
    for row in mixed:
        remaining_tokens[row.doc_id] += (
            len(tokenizer_pair()[0].encode(row.text).ids) + 1
        )
    for piece in pieces:
        remaining_tokens[piece.doc_id] -= piece.length
    assert set(remaining_tokens.values()) == {0}


@pytest.mark.parametrize(
    "name, n_rows", list(zip(STAGES, [0, 1, 4, 0, 4], strict=True))
)
def test_each_stage_handles_duplicate_rows_with_null_or_blank_text(spark, name, n_rows):
    docs_df = create_df(
        spark, [(None,) * 4, (None,) * 4, (1, "", None, "web"), (1, " ", "en", None)]
    )
    assert len(STAGES[name](spark, docs_df, "").collect()) == n_rows


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    create_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
