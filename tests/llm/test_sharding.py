from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from livetally.llm.queries import minimax_sharding
from livetally.llm.sharding import (
    find_minimax_boundaries,
    shard_documents,
    write_shards,
)
from tests.llm.corpora import (
    create_documents_df,
    create_df,
    create_edge_case_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import new_session_with_settings


def min_shard_capacity(sizes, n_shards) -> int:
    """Compute the minimax shard size by dynamic programming over all contiguous splits."""
    prefix_sums = np.cumsum([0, *sizes])
    best = prefix_sums
    for _ in range(n_shards - 1):
        best = [
            np.maximum(best[: n + 1], end - prefix_sums[: n + 1]).min()
            for n, end in enumerate(prefix_sums)
        ]
    return best[-1]


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize(
    ("n_groups", "n_shards", "giant_at"),
    [
        (900, 7, None),
        *((900, 12, index) for index in (0, 450, 899)),
        (5, 5, 2),
        (3, 6, 1),
        (50, 1, 0),
    ],
)
def test_boundaries_are_optimal_and_minimize_empty_shards(
    spark, n_groups, n_shards, giant_at
):
    rng = random.Random(n_groups)
    sizes = [1 + int(rng.lognormvariate(4, 1.2)) for _ in range(n_groups)]
    if giant_at is not None:
        sizes[giant_at] = sum(sizes) // 2
    groups_df = create_df(spark, enumerate(sizes), "rank long, size long")
    boundaries = [
        0,
        *find_minimax_boundaries(groups_df, n_shards, block_groups=4),
        n_groups,
    ]
    shard_sizes = [
        sum(sizes[start:end]) for start, end in zip(boundaries, boundaries[1:])
    ]
    assert len(shard_sizes) == n_shards and sum(shard_sizes) == sum(sizes)
    assert max(shard_sizes) == min_shard_capacity(sizes, n_shards)
    assert np.count_nonzero(shard_sizes) == min(n_groups, n_shards)


def test_sample_is_sharded_into_contiguous_groups(spark, sample_dir, sample_texts):
    rows = sorted(
        minimax_sharding(spark, sample_dir).collect(), key=lambda r: (r.shard, r.slot)
    )
    groups = defaultdict(list)
    shard_sizes = Counter()
    shard_by_text = {}
    for doc_id, text in sorted(sample_texts.items()):
        groups[text.encode()].append(doc_id)
    for row in rows:
        text = sample_texts[row.doc_id].encode()
        assert (row.size, row.text_crc32) == (len(text) + 16, zlib.crc32(text))
        assert shard_by_text.setdefault(text, row.shard) == row.shard
        shard_sizes[row.shard] += row.size
    assert [row.doc_id for row in rows] == [
        doc_id for ids in groups.values() for doc_id in ids
    ]
    sizes = [(len(text) + 16) * len(ids) for text, ids in groups.items()]
    assert set(shard_sizes) == set(range(40)) and max(
        shard_sizes.values()
    ) == min_shard_capacity(sizes, 40)
    assert_contiguous_slots(rows)


def test_assigns_slot_to_every_edge_case_row(spark):
    rows = shard_documents(create_edge_case_documents_df(spark), 3).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        make_edge_case_rows()
    )
    assert {row.rank for row in rows} == {"mine"}
    assert_contiguous_slots(rows)
    assert shard_documents(create_documents_df(spark, []), 3).isEmpty()


def test_slot_assignment_spreads_skewed_null_ids_across_tasks(spark):
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.minPartitionNum": 64,
    }
    docs_df = new_session_with_settings(spark, settings).range(9000)
    docs_df = docs_df.selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "nvl(string(doc_id), 'x') AS text"
    )
    rows = (
        shard_documents(docs_df, 3)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    copies_by_task = Counter(row.task for row in rows if row.doc_id is None)
    assert len(rows) == 9000 and copies_by_task.total() == 3000
    assert max(copies_by_task.values()) < 1000
    assert_contiguous_slots(rows)


def test_written_shards_preserve_document_order(spark, tmp_path):
    docs_df = create_documents_df(
        spark, ((n, generate_text(n, 20)) for n in range(200))
    )
    write_shards(docs_df, 3, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    assert [n for file in files for n in pq.read_table(file)["doc_id"].to_pylist()] == [
        *range(200)
    ]
