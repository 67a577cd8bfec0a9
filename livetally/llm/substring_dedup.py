"""Remove passages that also occur in a document with a smaller id."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from livetally.llm.frames import join_with_prefilter, stored, unnest_rows
from livetally.llm.paragraph_minhash import SimilarityConfig, repeated_paragraphs
from livetally.llm.verbatim_runs import repeated_runs

_SPANS_SCHEMA = "array<struct<start int, end int>>"
_DEDUPED_TEXT_SCHEMA = f"text string, n_removed_words long, removed {_SPANS_SCHEMA}"


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort the spans and merge any that overlap or are adjacent."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove already merged word spans from ``text`` and join the remaining parts with newlines."""
    byte_values = np.frombuffer(text, np.uint8)
    is_word = (byte_values != 0x20) & ((byte_values < 0x09) | (byte_values > 0x0D))
    boundaries = np.flatnonzero(np.diff(is_word, prepend=False, append=False))
    # Byte offsets for word n: the end of word n - 1 and the start of word n.
    prev_word_ends = np.append(0, boundaries[1::2])
    word_starts = np.append(boundaries[::2], len(text))
    keep_starts = [0, *(word_starts[end] for _, end in spans)]
    keep_ends = [*(prev_word_ends[start] for start, _ in spans), len(text)]
    return b"\n".join(
        text[start:end] for start, end in zip(keep_starts, keep_ends) if start < end
    )


def remove_repeated_passages(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate passages in ``text``, adding ``n_removed_words`` and the ``removed`` word spans.

    A duplicate passage is a paragraph similar to one in another document, or a run of words that
    occurs verbatim in another document. Both have at least ``config.min_words`` words. The passage
    is kept in the document with the smallest id, with null ids sorting last. Repeats within a text
    or between rows that share an id are not removed. Every row is returned, and texts without
    duplicate passages, including nulls, are unchanged. The two added columns replace any existing
    columns of the same name.
    """
    spans = repeated_paragraphs(docs, config).unionByName(
        repeated_runs(docs, config.min_words)
    )
    spans_by_doc = spans.groupBy("doc").agg(
        F.collect_set(F.array("start", "end")).alias("spans")
    )
    join_result = join_with_prefilter(docs, stored(spans_by_doc))
    arrow_type = to_arrow_type(DataType.fromDDL(_DEDUPED_TEXT_SCHEMA))

    def dedup_text(text: bytes | None, spans: list[list[int]] | None) -> tuple:
        if not spans:
            return None, 0, []
        merged = merge_spans(map(tuple, spans))
        remaining_text = remove_spans(text, merged).decode(errors="replace")
        return remaining_text, sum(end - start for start, end in merged), merged

    def dedup_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            [dedup_text(t.as_py(), s.as_py()) for t, s in zip(texts, spans)], arrow_type
        )

    dedup_result = F.arrow_udf(dedup_batch, _DEDUPED_TEXT_SCHEMA)(
        F.expr("binary(row.text)"), "spans"
    )
    changed = join_result.joined.select("row", dedup_result.alias("cut")).selectExpr(
        "row",
        "coalesce(cut.text, row.text) AS text",
        "cut.n_removed_words",
        "cut.removed",
    )
    unchanged = join_result.passed.selectExpr(
        "row",
        "row.text",
        "0L AS n_removed_words",
        f"CAST(array() AS {_SPANS_SCHEMA}) AS removed",
    )
    return unnest_rows(
        changed.unionByName(unchanged), "text", "n_removed_words", "removed"
    )
