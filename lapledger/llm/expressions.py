"""Text expressions using Spark built-ins. Each is at most O(n log n) in the text length."""

import codecs
import json
import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.functions import ColumnOrName

WORD_PATTERN = r"\S+"
"""Matches a word delimited by ASCII whitespace, consistent with ``bytes.split``."""


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def encode_utf8(text: ColumnOrName) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def split_words(text: ColumnOrName) -> Column:
    """Split text on ASCII whitespace. Null returns an empty array."""
    # Java skips the regex engine when splitting on a single character, which is much faster.
    normalized = null_to_empty(text)
    for whitespace in "\t\n\v\f\r":
        normalized = F.replace(normalized, F.lit(whitespace), F.lit(" "))
    return F.array_remove(F.split(normalized, " "), "")


def hash_shingles(words: Column, shingle_size: int) -> Column:
    """Hash each shingle of ``shingle_size`` words in order; null if there are fewer than two.

    Bind ``words`` with ``let``: a plain column reference deserializes each word once per shingle.
    """

    def hash_shingle(start: Column) -> Column:
        return F.xxhash64(
            words[start], *(words[start + offset] for offset in range(1, shingle_size))
        )

    last_start = F.size(words) - shingle_size
    return F.when(
        last_start > 0, F.transform(F.sequence(F.lit(0), last_start), hash_shingle)
    )


def constant(value: list, schema: str) -> Column:
    """Build a nested literal, passing it to Spark as a single JSON string."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` or a loop within it references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that Catalyst cannot inline them into later loops or filters."""
    fields = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", F.inline(F.array(fields)))


def total(values: Column, data_type: str = "bigint") -> Column:
    """Sum the elements of an array."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan (Hillis-Steele), doubling the stride on each pass."""

    def scan_step(acc: Column, stride: Column) -> Column:
        def combine_at_stride(item: Column, i: Column) -> Column:
            return F.when(i < stride, item).otherwise(combine(acc[i - stride], item))

        return F.transform(acc, combine_at_stride)

    def scan(items: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(items) + 1).cast("int"))
        strides = F.transform(
            exponents, lambda exponent: F.pow(2, exponent).cast("int")
        )
        return F.aggregate(strides, items, scan_step)

    return let(values, scan)


def find_matches(
    text: Column, pattern: Column, length_fn: Callable[[Column], Column] = F.length
) -> Column:
    """Return the leftmost non-overlapping matches as structs of ``start``, ``end`` and ``value``.

    Offsets are zero-based, end-exclusive and in the units of ``length_fn``. They are computed as a
    cumulative sum of match and gap lengths. ``pattern`` must not match the empty string.
    """

    def compute_spans(values: Column) -> Column:
        def compute_offset_deltas(gaps: Column) -> Column:
            return F.transform(
                values, lambda value, i: length_fn(gaps[i]) + length_fn(value)
            )

        def build_span(value: Column, end: Column) -> Column:
            start = end - length_fn(value)
            return F.struct(
                start.alias("start"), end.alias("end"), value.alias("value")
            )

        gaps = F.when(F.size(values) > 0, F.split(text, pattern))
        return F.zip_with(
            values,
            prefix_scan(let(gaps, compute_offset_deltas), operator.add),
            build_span,
        )

    return let(F.regexp_extract_all(text, pattern, 0), compute_spans)


def encode_fixed_width(text: Column) -> Column:
    """Encode text as UTF-32 so that ``slice_fixed_width`` can index it without scanning."""
    return F.encode(text, "UTF-32")


def slice_fixed_width(encoded_text: Column, start: Column, end: Column) -> Column:
    """Return the characters in ``[start, end)`` of a text encoded by ``encode_fixed_width``."""
    byte_slice = F.substring(encoded_text, 4 * start + 1, 4 * (end - start))
    # Decoding strips one leading byte-order mark, so prepend one to preserve any in the text.
    return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), byte_slice), "UTF-32")
