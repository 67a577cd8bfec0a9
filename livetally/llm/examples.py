"""Sampling of labelled texts for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livetally.llm.frames import stored, uniform
from livetally.llm.words import text_or_empty


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int, balanced: bool = False
) -> DataFrame:
    """Sample up to ``max_examples`` labels by id hash and return ``label`` and the full ``text``.

    ``labels`` has ``doc_id`` and ``label``, a zero-based class index. Labels that are null or match
    no document are ignored, and duplicates count once. ``balanced`` gives each class an equal share
    of the sample, limited by the number of examples it has.
    """
    valid_df = labels.select("doc_id", "label").dropna()
    valid_df = stored(
        valid_df.join(docs.select("doc_id"), "doc_id", "left_semi").distinct()
    )
    class_counts = dict(valid_df.groupBy("label").count().collect())
    sample_rate = F.lit(0.0)
    for label, count in class_counts.items():
        population_size = (
            count * len(class_counts) if balanced else sum(class_counts.values())
        )
        sample_rate = F.when(
            F.col("label") == label, max_examples / population_size
        ).otherwise(sample_rate)
    sample_key = uniform("doc_id", F.lit("example"))
    sampled_df = (
        valid_df.filter(sample_key < sample_rate)
        .orderBy(sample_key, "label")
        .limit(max_examples)
    )
    texts_df = docs.select("doc_id", text_or_empty().alias("text"))
    return texts_df.join(F.broadcast(sampled_df), "doc_id").select("label", "text")
