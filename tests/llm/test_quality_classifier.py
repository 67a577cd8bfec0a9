from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from livetally.llm.quality_classifier import (
    Ftrl,
    extract_features,
    fit_quality_weights,
    score_quality,
)
from livetally.llm.queries import (
    is_held_out,
    quality_classifier,
    read_documents,
    with_quality_scores,
)
from tests.llm.corpora import (
    create_documents_df,
    create_df,
    create_edge_case_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_held_out_recall_meets_threshold_for_both_classes(spark, data_dir, scale):
    labels_df = spark.read.parquet(str(data_dir / scale / "labels.parquet"))
    scored_df = quality_classifier(spark, str(data_dir / scale)).join(
        labels_df, "doc_id"
    )
    is_correct = (F.col("predicted") == F.col("quality")).cast("int")
    recall_df = scored_df.filter("held_out").groupBy("quality").agg(F.avg(is_correct))
    assert min(dict(recall_df.collect()).values()) >= 0.97


def test_scores_are_independent_of_held_out_labels_and_partitioning(
    spark, sample_dir, tmp_path
):
    flipped = F.when(is_held_out(), 1 - F.col("quality")).otherwise(F.col("quality"))
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet").withColumn(
        "quality", flipped
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = read_documents(spark, sample_dir)
    baseline_scores, perturbed_scores = (
        dict(with_quality_scores(*args).select("doc_id", "score").collect())
        for args in (
            (docs_df, sample_dir),
            (docs_df.select("doc_id", "text").repartition(5), tmp_path),
        )
    )
    assert baseline_scores == perturbed_scores


def test_updates_match_published_ftrl_algorithm():
    examples = [(generate_text(n, 12) + " $$$" * (n % 2), 1 - n % 2) for n in range(30)]
    alpha, beta, l1, l2 = 0.3, 1.0, 0.05, 0.5
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(i):
        soft_thresholded = math.copysign(max(abs(z[i]) - l1, 0), z[i])
        return -soft_thresholded / ((beta + math.sqrt(n[i])) / alpha + l2)

    for text, label in examples * 2:
        x = dict(zip(*(part.tolist() for part in extract_features(text.encode()))))
        w = {i: compute_weight(i) for i in x}
        error = 1 / (1 + math.exp(-sum(w[i] * x[i] for i in x))) - label
        for i in x:
            g = error * x[i]
            z[i] += g - (math.sqrt(n[i] + g * g) - math.sqrt(n[i])) / alpha * w[i]
            n[i] += g * g

    texts, labels = zip(*examples)
    shard = pa.table(
        {"text": list(map(str.encode, texts)), "label": labels, "turn": range(30)}
    )
    fitted_weights = Ftrl(alpha, beta, l1, l2, epochs=2).learn(shard).to_pydict()
    assert dict(zip(*fitted_weights.values())) == pytest.approx(
        {i: compute_weight(i) for i in z if compute_weight(i)}
    )


def test_handles_edge_case_rows_and_labels(spark):
    docs_df = create_edge_case_documents_df(spark)
    labels_df = create_df(
        spark,
        [(0, 1), (6, 0), (6, 0), (9, 1), (3, None), (4, 7), (None, 0)],
        LABELS_SCHEMA,
    )
    scored_df = score_quality(docs_df, fit_quality_weights(docs_df, labels_df))
    rows = scored_df.collect()
    scores = {row.doc_id: row.score for row in rows}
    assert Counter(row[:2] for row in rows) == Counter(make_edge_case_rows())
    assert scores[0] == scores[1] == scores[2] and 0 < scores[6] < 0.5 < scores[10] < 1
    assert "Exchange" not in get_physical_plan(scored_df)


def test_accepts_all_documents_when_trained_without_labels(spark):
    weights = fit_quality_weights(
        create_documents_df(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )
    assert not np.any(weights)
    scored_df = score_quality(create_edge_case_documents_df(spark), weights).select(
        "score", "predicted"
    )
    assert set(scored_df.collect()) == {(0.5, 1)}
