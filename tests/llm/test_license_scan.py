from __future__ import annotations

import re

import pytest

from livetally.llm.license_scan import scan_licenses
from livetally.llm.license_signatures import BASE_SIGNATURES, SIGNATURES
from livetally.llm.queries import license_scan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    lowercase_ascii,
    create_edge_case_documents_df,
    get_physical_plan,
)

# Synthetic license notices mapped to their expected license labels.
NOTICES = {
    "Licensed under CC BY-NC-SA 4.0.": "cc-by-nc-sa-4.0",
    "Photo: cc by-nc, text: CC-BY": "cc-by,cc-by-nc",
    "Creative Commons Attribution-ShareAlike 3.0 Unported": "cc-by-sa-3.0",
    "see https://creativecommons.org/licenses/by-nd/2.5/": "cc-by-nd-2.5",
    "This work is licensed under the GNU General Public License, version 3.": "gpl-3.0",
    "GNU Lesser General Public License v2.1": "lgpl-2.1",
    "GNU Affero General\nPublic License": "agpl",
    "GNU General Public License as published by the Free Software Foundation; either version 2": (
        "gpl-2.0"
    ),
    "Licensed under the Apache License, Version 2.0. All rights reserved.": (
        "all-rights-reserved,apache-2.0"
    ),
    "// SPDX-License-Identifier: MIT-0": "mit-0",
    "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
    "Licensed under the Teapot Sharing License": "other-license",
    "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
    "Tous droits réservés": "all-rights-reserved",
    "Kaffee mit Milch; submit license; MİT license; an Apache helicopter; cc byé": "",
}


def tokenize(text) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def expected_labels(words) -> set[str]:
    """Match every signature without keyword prefiltering and resolve overlaps pairwise."""
    text, detections = f" {' '.join(words)} ", []
    for rule, signature in enumerate(SIGNATURES):
        for match in re.finditer(f" (?:{signature.pattern})(?= )", text, re.ASCII):
            detections.append((set(range(*match.span())), signature.priority, rule))

    def is_superseded(
        span, priority, rule, other_span, other_priority, other_rule
    ) -> bool:
        other_precedence = other_priority, span < other_span, -other_rule
        return bool(span & other_span) and other_precedence > (
            priority,
            other_span < span,
            -rule,
        )

    return {
        SIGNATURES[hit[2]].label
        for hit in detections
        if not any(is_superseded(*hit, *other) for other in detections)
    }


def expected_row(doc_id, text) -> tuple:
    words = tokenize(text)
    matches = [
        (pos, signature.label)
        for signature, phrase in (
            (signature, signature.pattern.split()) for signature in BASE_SIGNATURES
        )
        for pos in range(len(words))
        if words[pos : pos + len(phrase)] == phrase
    ]
    starts = [pos for pos, _ in matches]
    base_labels = {label for _, label in matches}
    bounds = min(starts, default=None), max(starts, default=None)
    labels = ",".join(sorted(base_labels)), ",".join(
        sorted(base_labels | expected_labels(words))
    )
    return doc_id, len(words), len(matches), *bounds, *labels


def test_each_keyword_is_in_every_match_of_its_signature():
    assert len(SIGNATURES) > 300
    for signature in SIGNATURES:
        optional_words = r"\(\?:[^()]* \)\?|\(\?: [^()]*\)(?:\?|\{[\d,]+\}\??)"
        required = re.sub(optional_words, "", signature.pattern)
        while "(" in required:
            required = re.sub(r"\([^()]*\)", "#", required)
        assert all(
            signature.keyword in branch.split() for branch in required.split("|")
        ), signature


def test_keeps_most_specific_detection(spark):
    rows = scan_licenses(create_documents_df(spark, enumerate(NOTICES))).collect()
    assert {row.text: ",".join(row.licenses) for row in rows} == NOTICES
    assert all((row.score > 0) == bool(row.licenses) and row.score <= 1 for row in rows)


def test_scan_matches_brute_force(spark, sample_texts, tmp_path):
    texts = [*sample_texts.values(), *NOTICES, " ".join(NOTICES), *EDGE_CASE_TEXTS]
    create_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    scanned_df = license_scan(spark, str(tmp_path))
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(scanned_df))
    assert get_physical_plan(scanned_df).count("translate(") == 1
    rows = sorted(row[:-1] for row in scanned_df.collect())
    assert rows == [expected_row(*row) for row in enumerate(texts)]


def test_scans_repeated_notices_without_truncation(spark):
    scanned_df = scan_licenses(create_documents_df(spark, [(1, "cc by nc " * 30_000)]))
    assert scanned_df.selectExpr("size(detections)", "licenses").first() == (
        60_000,
        ["cc-by-nc"],
    )


@pytest.mark.parametrize("keep", ["true", "false"])
def test_preserves_columns_for_edge_cases_and_empty_input(spark, keep):
    docs_df = create_edge_case_documents_df(spark).where(keep)
    assert (
        scan_licenses(docs_df).where("words = 'mine' AND score = 0").count()
        == docs_df.count()
    )
