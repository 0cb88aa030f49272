"""Detect and redact personally identifiable information (PII) using weak supervision.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on each.
Expectation-maximisation estimates each labeler's reliability from the votes across the corpus, and
a span classifier is trained on the resulting labels. Well-formed email and IP addresses, card
numbers and international phone numbers are always treated as PII; the classifier adds to them.

Candidate extraction, voting, scoring and redaction use built-in, per-row expressions. Only the
counts per vote combination are shuffled, and their number does not grow with the corpus.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.llm import weak_supervision
from lapledger.llm.corpus import with_original_columns
from lapledger.llm.expressions import (
    constant,
    slice_fixed_width,
    find_matches,
    encode_fixed_width,
    let,
    null_to_empty,
    prefix_scan,
    total,
    with_columns_evaluated_once,
)
from lapledger.llm.pii_labelers import (
    PREFILTER_CHARS,
    KINDS,
    LABELERS,
    TRAITS,
    dispatch_by_kind,
)
from lapledger.llm.weak_supervision import Classifier

_CONTEXT_CHARS = 24


def train_span_classifier(docs: DataFrame) -> Classifier:
    """Train on all candidate spans in ``text``. If there are none, labelers get equal weights."""
    candidates = _with_candidates(docs.select("text")).select(F.inline("candidates"))
    # Collects at most one row per combination of kind, ternary votes and binary features.
    counts = sorted(candidates.groupBy("kind", "evidence").count().collect())
    one_hot_kinds = np.eye(len(KINDS))[[row["kind"] for row in counts]]
    evidence = np.array([row["evidence"] for row in counts], float)
    votes, features = np.hsplit(
        evidence.reshape(-1, len(LABELERS) + len(TRAITS)), [len(LABELERS)]
    )
    return weak_supervision.fit(
        one_hot_kinds, votes, features, np.array([row["count"] for row in counts])
    )


def find_personal_data(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Return each row's ``doc_id`` and its ``spans``, ordered by start and then by kind.

    A span has a ``kind``, ``start`` and ``end`` character offsets, the classifier's
    ``probability``, and a ``certain`` flag set when its format alone identifies it as PII.
    ``certain`` spans of different kinds may overlap; any other span contained in an earlier one is
    dropped. Null and empty texts have no spans, and duplicate rows get identical spans.
    """
    return _with_spans(docs.select("doc_id", "text"), classifier).select(
        "doc_id", "spans"
    )


def redact_personal_data(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Replace each PII span in ``text`` with its kind, e.g. "[EMAIL]", merging overlapping spans.

    All rows and other columns are preserved. Texts without spans, including nulls, are unchanged.
    """
    text, spans = F.col("text"), F.col("spans")
    texts, columns = with_original_columns(docs, "text")

    def redact(encoded: Column, max_ends: Column) -> Column:
        def redact_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            placeholder = F.format_string("[%s]", F.upper(span["kind"]))
            prefix = slice_fixed_width(encoded, prev_end, span["start"])
            return F.when(span["start"] >= prev_end, F.concat(prefix, placeholder))

        suffix = slice_fixed_width(encoded, F.array_max(max_ends), F.length(text))
        return F.concat_ws("", F.transform(spans, redact_segment), suffix)

    running_max_ends = prefix_scan(spans["end"], F.greatest)
    redacted = let(
        encode_fixed_width(text),
        lambda encoded: let(running_max_ends, lambda ends: redact(encoded, ends)),
    )
    columns["text"] = F.when(F.size(spans) > 0, redacted).otherwise(text).alias("text")
    return _with_spans(texts, classifier).select(*columns.values())


def _with_candidates(df: DataFrame) -> DataFrame:
    """Add the ``candidates`` found in ``text``, each with its votes and features as ``evidence``."""
    text = null_to_empty("text")
    df = with_columns_evaluated_once(
        df, marks=F.regexp_replace(text, f"[^{PREFILTER_CHARS}]+", "")
    )
    eligible_kinds = (
        F.when(F.col("marks").rlike(kind.gate), index)
        for index, kind in enumerate(KINDS)
    )
    patterns = constant([kind.pattern for kind in KINDS], "array<string>")

    def find_kind_matches(kind: Column) -> Column:
        return F.transform(
            find_matches(text, patterns[kind]), lambda m: m.withField("kind", kind)
        )

    def is_plausible(match: Column) -> Column:
        plausible = dispatch_by_kind(
            match, lambda kind: kind.plausible and kind.plausible(match["value"])
        )
        return F.coalesce(plausible, F.lit(True))

    def annotate_matches(encoded: Column) -> Column:
        def annotate(match: Column) -> Column:
            start = match["start"]
            left_context = slice_fixed_width(
                encoded, F.greatest(start - _CONTEXT_CHARS, F.lit(0)), start
            )
            is_valid = dispatch_by_kind(
                match, lambda kind: kind.check and kind.check(match["value"])
            )
            return match.withField("before", left_context).withField("checks", is_valid)

        return F.transform("matches", annotate)

    def label_candidate(candidate: Column) -> Column:
        votes = (labeler(candidate) for labeler in LABELERS.values())
        features = (feature(candidate).cast("int") for feature in TRAITS.values())
        certain = dispatch_by_kind(candidate, lambda kind: F.lit(kind.certain))
        return F.struct(
            *(candidate[name].alias(name) for name in ("start", "kind", "end")),
            (certain & F.coalesce(candidate["checks"], F.lit(True))).alias("certain"),
            F.array(*votes, *features).alias("evidence"),
        )

    matches = F.flatten(
        F.transform(F.array_compact(F.array(*eligible_kinds)), find_kind_matches)
    )
    df = with_columns_evaluated_once(df, matches=F.filter(matches, is_plausible))
    annotated = let(
        F.when(F.size("matches") > 0, encode_fixed_width(text)), annotate_matches
    )
    return with_columns_evaluated_once(
        df, candidates=F.sort_array(F.transform(annotated, label_candidate))
    )


def _with_spans(df: DataFrame, classifier: Classifier) -> DataFrame:
    kind_names = constant([kind.name for kind in KINDS], "array<string>")
    weights = constant(list(classifier.weights), "array<double>")

    def score(candidate: Column) -> Column:
        terms = F.transform(
            candidate["evidence"], lambda value, i: value * weights[len(KINDS) + i]
        )
        logit = weights[candidate["kind"]] + total(terms, "double")
        return F.struct(
            kind_names[candidate["kind"]].alias("kind"),
            *(candidate[name].alias(name) for name in ("start", "end", "certain")),
            (1 / (1 + F.exp(-logit))).alias("probability"),
        )

    def drop_nested_spans(max_ends: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            return (
                span["certain"]
                | (index == 0)
                | (span["end"] > F.get(max_ends, index - 1))
            )

        return F.filter("accepted", should_keep)

    scored = F.transform("candidates", score)
    accepted = F.filter(
        scored, lambda span: span["certain"] | (span["probability"] > 0.5)
    )
    df = with_columns_evaluated_once(_with_candidates(df), accepted=accepted)
    return with_columns_evaluated_once(
        df, spans=let(prefix_scan(F.col("accepted.end"), F.greatest), drop_nested_spans)
    )
