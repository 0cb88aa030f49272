"""Helpers for building small synthetic corpora with edge-case rows."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

_COMMON_WORDS = (
    "the of and to a in is that it for was on with as be by this are at from".split()
)
_SYLLABLES = "ba ke li mo nu ra se ti vo ing er th".split()

# Names that the operators use for intermediate columns.
_CONFLICTING_COLUMNS = (
    "doc key words fingerprint size count block shard epoch kept spans rare digest row_no "
    "n_words marks part score rank lot"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÉCOLE İstanbul K no break \x1c\x85 😀 ﻿mark \x00nul",
    "line\nline\n\nline\r\n \n \nline",
]


def words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed: int, n_words: int) -> str:
    """Generate synthetic sentences that include common English stop words."""
    rng = random.Random(seed)
    tokens = []
    for index in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        if rng.random() < 0.35:
            (word,) = rng.choices(_COMMON_WORDS, [1 / rank for rank in range(1, 21)])
        tokens.append(
            word.title() if index % 12 == 0 else word + "." * (index % 12 == 11)
        )
    return " ".join(tokens)


def make_document_rows(texts: list[str | None]) -> list[tuple]:
    """Build English document rows from a single source, using each text's index as its ID."""
    return [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]


def with_edge_case_rows(rows: list[tuple]) -> list[tuple]:
    """Add edge-case texts, a duplicate row, a duplicate ID, and nulls in every column."""
    edge_cases = [
        (900 + index, text, "en", "web") for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicate_id_row = (rows[1][0], generate_prose(901, 70), "en", "web")
    return [
        *rows,
        *edge_cases,
        rows[0],
        duplicate_id_row,
        (None, generate_prose(902, 60), None, None),
        (None,) * 4,
    ]


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame with up to three partitions and extra columns to test name collisions."""
    extra_cols = {name: F.lit("extra") for name in _CONFLICTING_COLUMNS}
    return spark.createDataFrame(rows, schema).coalesce(3).withColumns(extra_cols)
