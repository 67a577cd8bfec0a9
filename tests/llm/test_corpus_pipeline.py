from __future__ import annotations

import pytest

from corpus_pipeline import COLUMNS, STAGES, run
from livetally.llm.frames import stored
from livetally.llm.queries import read_documents
from tests.llm.corpora import (
    create_documents_df,
    create_df,
    lowercase_ascii,
    create_edge_case_documents_df,
    sliding_windows,
    split_words,
)


def test_each_stage_transforms_previous_stage_output(spark, sample_dir, sample_texts):
    docs_df, stage_outputs = read_documents(spark, sample_dir), []
    for _, stage in STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, sample_dir))
        assert (
            docs_df.dtypes == read_documents(spark, sample_dir).select(*COLUMNS).dtypes
        )
        rows = docs_df.collect()
        assert all(row.n_chars == len(row.text) for row in rows)
        stage_outputs.append({row.doc_id: row.text for row in rows})
    quality_filtered, deduplicated, span_deduplicated, mixed = stage_outputs
    assert (
        set(sample_texts)
        > set(quality_filtered)
        > set(deduplicated)
        >= set(span_deduplicated)
        > set(mixed)
    )

    labels = spark.read.parquet(f"{sample_dir}/labels.parquet").collect()
    assert sum(
        (row.doc_id in quality_filtered) == row.quality for row in labels
    ) >= 0.99 * len(labels)
    assert len(set(deduplicated.values())) == len(deduplicated)
    windows = [
        w
        for text in span_deduplicated.values()
        for w in set(sliding_windows(split_words(lowercase_ascii(text)), 50))
    ]
    assert len(set(windows)) == len(windows)
    assert {
        row.doc_id for row in STAGES[-1][1](spark, docs_df, sample_dir).collect()
    } == set(mixed)


@pytest.mark.parametrize("is_empty", [False, True])
def test_pipeline_handles_edge_cases_and_empty_input(spark, tmp_path, is_empty):
    docs_df = (
        create_documents_df(spark, [])
        if is_empty
        else create_edge_case_documents_df(spark)
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = create_df(spark, [(1, None), (None, 0)], "doc_id long, quality int")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    first_pieces = (
        run(spark, str(tmp_path)).filter("piece = 0").orderBy("doc_id").collect()
    )
    expected_ids = [] if is_empty else [None, 0, 3, 4, 5, 6, 7, 8, 9, 50, 51, 51]
    assert [row.doc_id for row in first_pieces] == expected_ids
