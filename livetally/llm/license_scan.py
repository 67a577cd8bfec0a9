"""Detect license notices with ordered signature rules, using only built-in Spark SQL functions.

Text is tokenized into words (runs of ASCII letters, digits and non-ASCII characters), with A to Z
lowercased. A signature is evaluated only if its keyword is among those words, so most texts skip
pattern matching entirely. Rows are scanned independently, without a shuffle.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from livetally.llm.frames import nest_rows, unnest_rows
from livetally.llm.license_signatures import SIGNATURES, Priority, Signature
from livetally.llm.words import text_or_empty

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_RULES_SCHEMA = (
    "map<string, array<struct<rule int, label string, priority int, regex string>>>"
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` only once, even if ``body`` references it inside nested lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _rules_by_keyword(signatures: Sequence[Signature]) -> Column:
    """Build a constant map from each keyword to its rules.

    The regexes run on indexed words, such as " 0:mit 1:license ", so matches include positions.
    """
    rules = defaultdict(list)
    for rule_index, (label, keyword, pattern, priority) in enumerate(signatures):
        regex = f" (?:{pattern})".replace(" ", " [0-9]++:") + "(?= )"
        rules[keyword].append(
            {"rule": rule_index, "label": label, "priority": priority, "regex": regex}
        )
    return F.from_json(F.lit(json.dumps(rules)), _RULES_SCHEMA)


def _find_detections(words: Column, rules: Column) -> Column:
    """Return all matches of the rules whose keyword occurs in ``words``, sorted by position."""

    def parse_index(indexed_word: Column) -> Column:
        return F.substring_index(indexed_word, ":", 1).cast("long")

    def find_matches(indexed_text: Column, rule: Column) -> Column:
        return F.transform(
            F.regexp_extract_all(indexed_text, rule["regex"], 0),
            lambda match: F.struct(
                parse_index(match).alias("first_word"),
                parse_index(F.substring_index(match, " ", -1)).alias("last_word"),
                *(rule[name].alias(name) for name in ("rule", "label", "priority")),
            ),
        )

    def apply_rules(keywords: Column) -> Column:
        indexed_words = F.transform(
            words, lambda word, index: F.concat_ws(":", index.cast("string"), word)
        )
        indexed_text = F.when(
            F.size(keywords) > 0, F.concat_ws(" ", F.lit(""), indexed_words, F.lit(""))
        )
        candidate_rules = F.flatten(
            F.transform(keywords, lambda keyword: rules[keyword])
        )
        return _let(
            indexed_text,
            lambda text: F.transform(
                candidate_rules, lambda rule: find_matches(text, rule)
            ),
        )

    return F.sort_array(
        F.flatten(_let(F.array_intersect(words, F.map_keys(rules)), apply_rules))
    )


def _takes_precedence(left: Column, right: Column) -> Column:
    """Return whether detection ``left`` overlaps ``right`` and takes precedence over it.

    Precedence goes to the higher priority, then the containing span, then the earlier rule.
    """

    def contains(outer: Column, inner: Column) -> Column:
        starts_at_or_before = outer["first_word"] <= inner["first_word"]
        return starts_at_or_before & (outer["last_word"] >= inner["last_word"])

    overlaps = (left["first_word"] <= right["last_word"]) & (
        right["first_word"] <= left["last_word"]
    )
    return overlaps & (
        F.when(
            left["priority"] != right["priority"], left["priority"] > right["priority"]
        )
        .when(contains(left, right) != contains(right, left), contains(left, right))
        .otherwise(left["rule"] < right["rule"])
    )


def _resolve_overlaps(found: Column) -> Column:
    """Flag each detection as ``suppressed`` if an overlapping detection takes precedence.

    Overlapping detections start less than the longest span apart, and each rule matches at most
    once per start position. This bounds their distance in the sorted array, so the scan takes
    linear time even for a text with many notices.
    """

    def flag_detections(radius: Column) -> Column:
        def flag_detection(detection: Column, index: Column) -> Column:
            neighbors = F.slice(
                found, F.greatest(index - radius, F.lit(0)) + 1, 2 * radius + 1
            )
            is_suppressed = F.exists(
                neighbors, lambda neighbor: _takes_precedence(neighbor, detection)
            )
            return detection.withField("suppressed", is_suppressed)

        return F.transform(found, flag_detection)

    max_span = F.array_max(
        F.transform(found, lambda x: x["last_word"] - x["first_word"] + 1)
    )
    return _let(
        (max_span * F.size(F.array_distinct(found["rule"]))).cast("int"),
        flag_detections,
    )


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Add or replace the ``n_words``, ``detections``, ``licenses`` and ``score`` columns.

    Each detection has zero-based ``first_word`` and ``last_word`` positions, its ``rule`` index,
    that rule's ``label`` and ``priority``, and whether an overlapping detection ``suppressed`` it.
    ``licenses`` holds the sorted, distinct labels of unsuppressed detections, and ``score`` is
    their highest priority normalized to [0, 1]. A text without words or notices has no licenses
    and a score of 0. Duplicate rows are scanned separately.
    """
    lowercase_text = F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    tokenized = nest_rows(
        docs,
        F.regexp_extract_all(lowercase_text, F.lit(_WORD_PATTERN), 0).alias("words"),
    )
    detections = _let(
        _find_detections(F.col("words"), _rules_by_keyword(signatures)),
        _resolve_overlaps,
    )
    scanned = tokenized.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        detections.alias("detections"),
    )
    unsuppressed = F.filter("detections", lambda detection: ~detection["suppressed"])
    scanned = scanned.withColumns(
        {
            "licenses": F.sort_array(F.array_distinct(unsuppressed["label"])),
            "score": F.coalesce(F.array_max(unsuppressed["priority"]), F.lit(0))
            / int(max(Priority)),
        }
    )
    return unnest_rows(scanned, "n_words", "detections", "licenses", "score")
