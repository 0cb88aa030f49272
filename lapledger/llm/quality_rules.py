"""Quality rules based on repetition counts and distance from per-language reference profiles.

Each document has two histograms: characters by class, and words with one bin for each of the
language's most common words plus one for all others. Each is compared with the language's reference
using the Jensen-Shannon distance, which ranges from 0 for identical to 1 for disjoint
distributions. The character distance detects symbol noise and all-caps text; the word distance
detects menus, lists and other languages.

All features are computed with built-in, per-row expressions.
"""

from dataclasses import dataclass
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.llm.copies import find_duplicates, with_digest, with_shingle_hashes
from lapledger.llm.corpus import save, with_original_columns
from lapledger.llm.expressions import (
    WORD_PATTERN,
    let,
    null_to_empty,
    total,
    with_columns_evaluated_once,
    split_words,
)
from lapledger.operators.extremes import top_n_per_group
from lapledger.operators.joins import join_lookup

# Character histogram classes, in addition to a-z and a catch-all class.
_SPACE = r"\x09-\x0D"
_OTHER_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
_CAPITALS = r"\p{Lu}\p{Lt}"
_DIGITS = r"\p{N}"
_PROSE_PUNCTUATION = r""".,;:?'"()\p{Pd}\p{Pi}\p{Pf}。，、"""
_N_CLASSES = 7

_SYMBOLS = "#*$%&|<>"
_REPEAT_WINDOW = 5

# Quantising proportions keeps cardinality low enough for exact medians with partial aggregation.
_SHARE_STEPS = 10_000


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a document.

    A document fails outright with fewer than ``min_words`` words or more than
    ``max_repeat_percent`` of them in repeated shingles. The distance checks require at least
    ``char_guard`` characters and ``word_guard`` words, respectively. To allow for sampling noise in
    a text of n words, the squared distance thresholds are increased by ``slack`` / n.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_char_distance: float = 0.16
    char_guard: int = 50
    max_word_distance: float = 0.25
    word_guard: int = 50
    slack: float = 3.0


@dataclass(frozen=True)
class ReferenceProfiles:
    """Per-language reference distributions.

    ``languages`` holds ``char_shares``, ``common_words`` and ``word_shares`` for each ``lang``.
    ``counts`` holds the features computed while fitting on ``docs``, for reuse during evaluation.
    """

    languages: DataFrame
    docs: DataFrame | None = None
    counts: DataFrame | None = None


def fit_reference_profiles(
    docs: DataFrame,
    n_common_words: int = 20,
    min_words: int = QualityThresholds.word_guard,
) -> ReferenceProfiles:
    """Compute ``char_shares``, ``common_words`` and their ``word_shares`` for each ``lang``.

    Each group of exact or near duplicates counts as one text, regardless of size. Character
    statistics use texts with at least one word, and word statistics those with at least
    ``min_words``. A word is common only if most of the latter contain it, and proportions are
    medians across texts, so low-quality text cannot distort a profile unless it makes up half of
    the language's distinct texts. The result is materialised so that Spark knows whether it is
    small enough to broadcast.
    """
    id_cols = [name for name in docs.columns if name.lower() == "doc_id"]
    all_texts = with_digest(
        docs.select(*id_cols, "lang", null_to_empty("text").alias("text"))
    )
    texts = all_texts.drop(*id_cols).filter(F.col("text").rlike(WORD_PATTERN))
    duplicates = find_duplicates(_with_repetition_stats(texts), "n_repeat_words")
    tokenized = with_columns_evaluated_once(
        duplicates.once(texts), words=split_words("text")
    )
    common_words = save(
        _find_common_words(
            tokenized.filter(F.size("words") >= min_words), n_common_words
        )
    )
    features = _with_counts(join_lookup(all_texts, common_words.rows, ["lang"], "left"))
    features = save(features.drop("text", "common_words"))

    deduped = duplicates.once(features.rows.drop(*id_cols).filter("n_words > 0"))
    deduped = deduped.withColumn(
        "word_counts", F.when(deduped["n_words"] >= min_words, deduped["word_counts"])
    )
    # Treat a text with no common words as another language and exclude it from word proportions.
    n_words = F.nullif(F.col("n_words"), F.element_at("word_counts", -1))
    medians = deduped.groupBy("lang").agg(
        _median_shares("char_counts", F.col("n_chars"), _N_CLASSES).alias(
            "char_shares"
        ),
        _median_shares("word_counts", n_words, n_common_words + 1).alias("word_shares"),
    )
    normalized = {
        name: _normalize_shares(F.col(name)) for name in ("char_shares", "word_shares")
    }
    profiles = save(
        join_lookup(
            medians.withColumns(normalized), common_words.rows, ["lang"], "left"
        )
    ).rows
    counts = join_lookup(
        features.rows, duplicates.texts.filter("n_repeat_words > 0"), ["digest"], "left"
    )
    return ReferenceProfiles(profiles, docs, counts.fillna(0, "n_repeat_words"))


def evaluate_quality(
    docs: DataFrame,
    references: ReferenceProfiles,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each row's ``doc_id``, its counts and distances, ``base_failed`` and ``kept``.

    ``word_chars`` counts the characters in words, ``n_dup_lines`` the lines that contain a word and
    duplicate an earlier line, and ``n_repeat_words`` the words in repeated five-word shingles.
    Null and empty texts have zero counts and fail. A distance is null, and its check is skipped, if
    the text is too short or has no reference profile. Rows with a null ``lang`` skip the word
    distance check. Duplicate rows get identical results. If ``docs`` is the DataFrame that the
    references were fitted on, the stored counts are reused instead of scanning it again.
    """
    if docs is references.docs:
        features = join_lookup(
            references.counts, references.languages, ["lang"], "left"
        )
    else:
        features = _with_quality_features(
            docs.select("doc_id", "text", "lang"), references
        )
    return _apply_quality_thresholds(features, ["doc_id"], thresholds)


def drop_poor_quality(
    docs: DataFrame,
    references: ReferenceProfiles,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all columns.

    Counts are recomputed per row, because joining the stored ones would shuffle whole documents.
    """
    texts, columns = with_original_columns(docs, "text", "lang")
    evaluated = _apply_quality_thresholds(
        _with_quality_features(texts, references),
        texts.drop("text", "lang").columns,
        thresholds,
    )
    return evaluated.filter("kept").select(*columns.values())


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance between two probability arrays that each sum to 1."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(left, right, lambda p, q: kl_term(p, q) + kl_term(q, p))
    return F.sqrt(F.abs(total(terms, "double")) / 2)


def _with_quality_features(docs: DataFrame, references: ReferenceProfiles) -> DataFrame:
    """Join each row to its language's reference profile and add all count features."""
    df = join_lookup(docs, references.languages, ["lang"], "left")
    return _with_counts(_with_repetition_stats(df).drop("windows"))


def _apply_quality_thresholds(
    df: DataFrame, passthrough_cols: list[str], thresholds: QualityThresholds
) -> DataFrame:
    """Return ``passthrough_cols``, counts, distances and pass/fail flags.

    ``df`` must have the columns added by ``_with_quality_features``.
    """
    n_words = F.col("n_words")

    def compute_distance(kind: str, size: Column, is_eligible: Column) -> Column:
        proportions = F.transform(f"{kind}_counts", lambda count: count / size)
        return F.when(
            is_eligible & (size > 0),
            jensen_shannon_distance(proportions, F.col(f"{kind}_shares")),
        )

    def exceeds_threshold(kind: str, threshold: float) -> Column:
        max_squared_distance = threshold**2 + F.try_divide(
            F.lit(thresholds.slack), n_words
        )
        return F.coalesce(
            F.col(f"{kind}_distance") ** 2 > max_squared_distance, F.lit(False)
        )

    n_chars = F.col("n_chars")
    has_language = F.col("lang").isNotNull()
    df = with_columns_evaluated_once(
        df,
        char_distance=compute_distance(
            "char", n_chars, n_chars >= thresholds.char_guard
        ),
        word_distance=compute_distance(
            "word", n_words, has_language & (n_words >= thresholds.word_guard)
        ),
    )
    is_repetitive = (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    base_failed = (n_words < thresholds.min_words) | is_repetitive
    is_char_outlier = exceeds_threshold("char", thresholds.max_char_distance)
    is_word_outlier = exceeds_threshold("word", thresholds.max_word_distance)
    return df.select(
        *passthrough_cols,
        "n_words",
        (n_chars - F.col("char_counts")[0]).cast("bigint").alias("word_chars"),
        *("n_symbols", "n_dup_lines", "n_repeat_words"),
        base_failed.alias("base_failed"),
        (~(base_failed | is_char_outlier | is_word_outlier)).alias("kept"),
        *("char_distance", "word_distance"),
    )


def _with_repetition_stats(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words`` and ``windows``, the shingle hashes also used for deduplication."""
    df = with_shingle_hashes(df, _REPEAT_WINDOW)
    df = df.withColumn("ordered", _sort_shingles_if_repeated(F.col("windows")))
    return with_columns_evaluated_once(
        df, n_repeat_words=_count_repeated_words(F.col("ordered"))
    ).drop("ordered")


def _with_counts(df: DataFrame) -> DataFrame:
    """Add the counts that do not depend on shingles. Requires ``text`` and ``common_words``."""
    text = null_to_empty("text")
    rare_chars = F.col("rare")

    def compute_word_stats(words: Column) -> Column:
        counts = _word_histogram(words, F.col("common_words")).alias("word_counts")
        return F.struct(F.size(words).cast("bigint").alias("n_words"), counts)

    df = with_columns_evaluated_once(
        df,
        of_words=let(split_words(text), compute_word_stats),
        rare=_extract_rare_characters(text),
    )
    return with_columns_evaluated_once(
        df.select("*", "of_words.*"),
        n_chars=F.length(text),
        n_symbols=_count_matching_chars(rare_chars, _SYMBOLS).cast("bigint"),
        n_dup_lines=_count_duplicate_lines(text).cast("bigint"),
        char_counts=_char_histogram(text, rare_chars),
    ).drop("of_words", "rare")


def _find_common_words(df: DataFrame, top_n: int) -> DataFrame:
    """Return up to ``top_n`` alphabetic words per language, ranked by document frequency."""
    # Append an empty-string sentinel to every row, so its count gives the number of rows.
    word = F.explode(F.array_append(F.array_distinct("words"), "")).alias("word")
    alpha_words = df.select("lang", word).filter(
        F.col("word").rlike(r"\A(?:\p{L}++|[\p{M}'])*+\z")
    )
    order_by = [F.desc("count"), "word"]
    top_words = top_n_per_group(
        alpha_words.groupBy("lang", "word").count(),
        ["lang"],
        order_by,
        top_n + 1,
        "place",
    )
    entries = F.sort_array(F.collect_list(F.struct("place", "word", "count"))).alias(
        "entries"
    )
    n_rows = F.col("entries")[0]["count"]
    common = F.filter(
        "entries", lambda entry, index: (index > 0) & (2 * entry["count"] > n_rows)
    )
    return (
        top_words.groupBy("lang")
        .agg(entries)
        .select("lang", common["word"].alias("common_words"))
    )


def _median_shares(counts_col: str, total_count: Column, max_bins: int) -> Column:
    """Build an aggregate of each bin's median proportion, scaled by ``_SHARE_STEPS``."""
    proportions = (F.get(counts_col, index) / total_count for index in range(max_bins))
    return F.array(
        *(F.median(F.rint(_SHARE_STEPS * proportion)) for proportion in proportions)
    )


def _normalize_shares(medians: Column) -> Column:
    non_null = F.array_compact(medians)
    median_sum = total(non_null, "double")
    return F.when(
        median_sum > 0, F.transform(non_null, lambda median: median / median_sum)
    )


def _extract_rare_characters(text: Column) -> Column:
    """Strip spaces and a-z, so the other character counts only scan a short string."""
    # Java tests listed characters with one lookup, which is much faster than a union of ranges.
    return F.regexp_replace(text, f"[{ascii_lowercase} ]+", "")


def _count_matching_chars(text: Column, char_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))


def _char_histogram(text: Column, rare_chars: Column) -> Column:
    """Count characters by class, with whitespace in the first bin."""
    space_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
    classes = (_SPACE, _OTHER_LETTERS, _CAPITALS, _DIGITS, _PROSE_PUNCTUATION)

    def build_histogram(counts: Column) -> Column:
        n_spaces, n_other_ws, *others = (counts[i] for i in range(1 + len(classes)))
        n_ascii_lower = F.length(text) - F.length(rare_chars) - n_spaces
        return F.array(
            n_spaces + n_other_ws,
            n_ascii_lower,
            *others,
            F.length(rare_chars) - sum(others, n_other_ws),
        )

    return let(
        F.array(
            space_count,
            *(_count_matching_chars(rare_chars, chars) for chars in classes),
        ),
        build_histogram,
    )


def _word_histogram(words: Column, common_words: Column) -> Column:
    """Count occurrences of each common word, with a final bin for all other words."""

    def lookup_word_ids(vocab_csv: Column) -> Column:
        return F.array_remove(
            F.transform(words, lambda word: F.find_in_set(word, vocab_csv)), 0
        )

    def build_histogram(word_ids: Column) -> Column:
        def count_occurrences(_: Column, index: Column) -> Column:
            return F.size(word_ids) - F.size(F.array_remove(word_ids, index + 1))

        return F.array_append(
            F.transform(common_words, count_occurrences),
            F.size(words) - F.size(word_ids),
        )

    return let(let(F.array_join(common_words, ","), lookup_word_ids), build_histogram)


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def _sort_shingles_if_repeated(shingles: Column) -> Column:
    """Return sorted (``hash``, ``start``) structs, or null if all shingles are distinct."""
    indexed = F.transform(
        shingles, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
    )
    return F.when(
        F.size(F.array_distinct(shingles)) < F.size(shingles), F.sort_array(indexed)
    )


def _count_repeated_words(sorted_shingles: Column) -> Column:
    """Count the words in repeated shingles, given the output of ``_sort_shingles_if_repeated``."""

    def find_repeated_starts(hashes: Column) -> Column:
        def is_duplicate(_: Column, index: Column) -> Column:
            prev_hash, next_hash = (F.get(hashes, index + offset) for offset in (-1, 1))
            return (hashes[index] == prev_hash) | (hashes[index] == next_hash)

        return F.sort_array(F.filter(sorted_shingles["start"], is_duplicate))

    def count_covered_words(starts: Column) -> Column:
        def count_non_overlapping(start: Column, index: Column) -> Column:
            return F.least(F.get(starts, index + 1) - start, F.lit(_REPEAT_WINDOW))

        return total(F.transform(starts, count_non_overlapping))

    n_covered = let(
        let(sorted_shingles["hash"], find_repeated_starts), count_covered_words
    )
    return F.when(sorted_shingles.isNotNull(), n_covered).otherwise(0)
