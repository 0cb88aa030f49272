"""Detect license statements with prioritized signature rules.

A single pass over a text's words prefilters the rules by keyword. Most texts contain no keyword
and skip pattern matching entirely. Overlapping detections are then resolved: a detection is
suppressed if it overlaps one of higher priority, or is contained in one of equal priority. For
example, "CC BY-NC 4.0" is not also labeled as a plain "CC BY-NC".

The scan uses only built-in row-level expressions, so it needs no shuffle.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.llm.expressions import (
    constant,
    find_matches,
    let,
    prefix_scan,
    with_columns_evaluated_once,
    split_words,
)
from lapledger.llm.license_rules import NOT_A_LICENSE, RULES, Rule

# Words consist of digits, letters and any non-ASCII characters.
_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())

_RULES_SCHEMA = (
    "array<struct<rule: int, label: string, keyword: string, pattern: string, priority: int, "
    "confidence: double>>"
)


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``detections``, ``labels`` and ``score``.

    A detection has the word offsets ``start`` and ``end``, its ``rule`` index, that rule's
    ``label``, ``priority`` and ``confidence``, and a ``suppressed`` flag. ``labels`` are the sorted
    labels of unsuppressed license detections, and ``score`` is their highest confidence. Null and
    empty texts have no words, no detections and score 0. Duplicate rows are scanned independently.
    """
    spaces = " " * len(_SEPARATORS)
    normalized = F.translate(
        "text", ascii_uppercase + _SEPARATORS, ascii_lowercase + spaces
    )
    df = with_columns_evaluated_once(
        docs.select("doc_id", "text"), words=split_words(normalized)
    )
    df = with_columns_evaluated_once(
        df, n_words=F.size("words").cast("bigint"), found=_match_rules(rules)
    )
    df = with_columns_evaluated_once(df, detections=_resolve(F.col("found")))
    accepted = F.filter(
        "detections", lambda d: ~d["suppressed"] & (d["label"] != NOT_A_LICENSE)
    )
    return df.select(
        *("doc_id", "n_words", "detections"),
        F.sort_array(F.array_distinct(accepted["label"])).alias("labels"),
        F.coalesce(F.array_max(accepted["confidence"]), F.lit(0.0)).alias("score"),
    )


def _match_rules(rules: Sequence[Rule]) -> Column:
    """Match rules whose keyword is in ``words``, sorting matches by start, length and priority."""
    # Each word is followed by one space, so the number of spaces equals the word count.
    rule_table = [
        rule._asdict() | {"rule": index, "pattern": f"(?<![^ ])(?:{rule.pattern}) "}
        for index, rule in enumerate(rules)
    ]
    keywords = constant(sorted({rule.keyword for rule in rules}), "array<string>")

    def count_words(text: Column) -> Column:
        return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))

    def match_rule(text: Column, rule: Column) -> Column:
        return F.transform(
            find_matches(text, rule["pattern"], count_words),
            lambda match: F.struct(
                match["start"].alias("start"),
                F.array(-match["end"], -rule["priority"]).alias("precedence"),
                match["end"].alias("end"),
                *(
                    rule[name].alias(name)
                    for name in ("rule", "label", "priority", "confidence")
                ),
            ),
        )

    def apply_rules(keyword_hits: Column) -> Column:
        candidates = F.filter(
            constant(rule_table, _RULES_SCHEMA),
            lambda r: F.array_contains(keyword_hits, r["keyword"]),
        )
        normalized = F.concat(F.array_join("words", " "), F.lit(" "))
        matches = let(
            normalized,
            lambda text: F.transform(candidates, lambda rule: match_rule(text, rule)),
        )
        return F.when(
            F.size(keyword_hits) > 0, F.sort_array(F.flatten(matches))
        ).otherwise(F.array())

    return let(F.array_intersect("words", keywords), apply_rules)


def _resolve(matches: Column) -> Column:
    """Flag suppressed detections, using two sweeps per priority to avoid pairwise comparison."""
    priorities = F.array_distinct(matches["priority"])

    def compute_bounds(priority: Column) -> Column:
        same_priority_ends = F.transform(
            matches, lambda d: F.when(d["priority"] == priority, d["end"])
        )
        higher_priority = F.transform(
            matches, lambda d: F.when(d["priority"] > priority, d)
        )
        return F.struct(
            prefix_scan(same_priority_ends, F.greatest).alias("equal_reach"),
            prefix_scan(higher_priority["end"], F.greatest).alias("higher_reach"),
            F.reverse(prefix_scan(F.reverse(higher_priority["start"]), F.least)).alias(
                "higher_onset"
            ),
        )

    def flag_suppressed(bounds_by_priority: Column) -> Column:
        def flag_detection(detection: Column, index: Column) -> Column:
            bounds = bounds_by_priority[detection["priority"]]
            suppressed = (
                (F.get(bounds["equal_reach"], index - 1) >= detection["end"])
                | (bounds["higher_reach"][index] > detection["start"])
                | (bounds["higher_onset"][index] < detection["end"])
            )
            detection = detection.withField(
                "suppressed", F.coalesce(suppressed, F.lit(False))
            )
            return detection.dropFields("precedence")

        return F.transform(matches, flag_detection)

    return let(
        F.map_from_arrays(priorities, F.transform(priorities, compute_bounds)),
        flag_suppressed,
    )
