"""Tokenize documents and split them into pieces that fit a training sequence."""

import json
import os
import re
import struct
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path
from threading import Timer

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lapledger.llm.expressions import null_to_empty
from lapledger.llm.tasks import map_partitions, release_memory, row_by_row

ID_BYTES = 4
"""Token ids are stored contiguously as little-endian unsigned 32-bit integers."""

# Byte-level BPE never merges across these boundaries: before whitespace that follows a
# non-whitespace character, and between a letter and the listed punctuation. Python's \s also
# matches the four separators \x1c to \x1f, which the tokenizer treats as non-whitespace.
_WORD_PATTERN = re.compile(
    r" [A-Za-zÀ-ÖØ-öø-ÿ]++(?=[ \n!-/:;?])|[^\S\x1c-\x1f]*+[\S\x1c-\x1f]++|\s++"
)

# Together these limit each worker's word cache to about 150 MB.
_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_LENGTH = 24

# Tasks in a stage run back to back, so being idle this long means the stage has finished.
_IDLE_SECONDS = 2
_idle_timers: list[Timer] = []


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> Path:
    """Return the path of a tokenizer file under ``TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str | os.PathLike,
    max_tokens: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append the EOS token ``end_id`` and split long documents into pieces.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids``. Every piece after
    a document's first has exactly ``max_tokens`` ids. A null or empty text yields only ``end_id``.
    Duplicate rows each produce their own pieces.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    chunker = _DocumentChunker(
        Path(tokenizer_path).read_text(encoding="utf-8"), max_tokens, end_id
    )
    texts = docs.select(
        F.col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_partitions(texts, chunker, schema)


class WordEncoder(dict):
    """A tokenizer wrapper that caches token ids per word without changing the output.

    Per-word encoding is safe for plain byte-level BPE. Other tokenizers receive the full text.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level(json.loads(definition))

    def encode(self, text: str) -> bytes:
        """Encode a text as packed token ids, without adding special tokens."""
        return b"".join(
            map(
                self.__getitem__,
                _WORD_PATTERN.findall(text) if self._by_word else [text],
            )
        )

    def __missing__(self, word: str) -> bytes:
        ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= _MAX_CACHED_WORDS:
                self._forget_latest()
            self[word] = packed
        return packed

    def _forget_latest(self) -> None:
        # Evict the newest entries, since words first seen later tend to be rarer.
        for _ in range(_MAX_CACHED_WORDS // 4):
            self.popitem()


@dataclass
class _DocumentChunker:
    definition: str
    max_tokens: int
    end_id: int

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        with _acquire_encoder(self.definition) as encoder:
            for batch in batches:
                yield from row_by_row(partial(self._pieces, encoder), batch)

    def _pieces(self, encoder: WordEncoder, row: dict) -> Iterator[tuple]:
        ids = encoder.encode(row["text"]) + struct.pack("<I", self.end_id)
        n_ids = len(ids) // ID_BYTES
        ends = range((n_ids - 1) % self.max_tokens + 1, n_ids + 1, self.max_tokens)
        for piece, (start, end) in enumerate(pairwise([0, *ends])):
            yield row["doc_id"], piece, start, end - start, ids[
                ID_BYTES * start : ID_BYTES * end
            ]


@contextmanager
def _acquire_encoder(definition: str) -> Iterator[WordEncoder]:
    """Yield the worker's encoder, and clear its cache after an idle timeout to free memory."""
    while _idle_timers:
        _idle_timers[-1].cancel()
        _idle_timers.pop().join()
    encoder = _get_cached_encoder(definition)

    def clear_cache() -> None:
        encoder.clear()
        release_memory()

    try:
        yield encoder
    finally:
        timer = Timer(_IDLE_SECONDS, clear_cache)
        timer.daemon = True
        timer.start()
        _idle_timers.append(timer)


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> WordEncoder:
    """Return one encoder per worker process, so its word cache is reused across tasks."""
    return WordEncoder(definition)


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            re.fullmatch(r"<\S+>", token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in definition["added_tokens"]
        )
    )
