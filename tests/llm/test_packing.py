from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from livetally.llm.packing import Packer, assemble_sequences, best_fit, tokenize_pieces
from livetally.llm.queries import best_fit_packing, get_piece_placements
from livetally.llm.tokens import build_token_encoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    create_edge_case_documents_df,
    make_edge_case_rows,
    generate_text,
)


def load_reference_encoder(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def expected_pieces(rows, path) -> Counter:
    encode = load_reference_encoder(path)
    pieces = Counter()
    for doc_id, text in rows:
        ids = encode(text) + [0]
        ends = sorted(range(len(ids), 0, -2048))
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            checksum = zlib.crc32(np.array(ids[start:end], "<u4").tobytes())
            pieces[doc_id, piece, start, end - start, checksum] += 1
    return pieces


def count_sequences(packed_rows, capacity) -> int:
    """Return the sequence count, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(database=None)
@given(st.lists(st.integers(1, 20)))
def test_best_fit_remaining_capacity_matches_brute_force(sizes):
    expected_free = []
    for size in sizes:
        remaining = min(
            (remaining for remaining in expected_free if remaining >= size), default=20
        )
        if remaining < 20:
            expected_free.remove(remaining)
        expected_free.append(remaining - size)
    bin_ids, _, free = best_fit(sizes, 20)
    assert sorted(free[bin_id] for bin_id in set(bin_ids)) == sorted(expected_free)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(spark, tokenizer_path, name):
    path = os.path.join(os.path.dirname(tokenizer_path), name)
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        "\n",
        "\t",
        "\xa0",
        "\x1c",
        "\x85",
        "'s",
        "'",
        "é",
        "7",
        "漢",
        "!",
        "the",
    ]
    texts = [*EDGE_CASE_TEXTS[1:], "a <|endoftext|> b", " " * 70_000 + "x"]
    texts += [
        "".join(rng.choices(fragments, k=length)) for length in (*range(200), 60_000)
    ]
    assert list(map(build_token_encoder(spark, path), texts)) == list(
        map(load_reference_encoder(path), texts)
    )


def test_sample_is_packed_within_one_percent_of_lower_bound(
    spark, sample_dir, sample_texts, tokenizer_path
):
    packed_rows = best_fit_packing(spark, sample_dir).collect()
    expected = expected_pieces(sample_texts.items(), tokenizer_path)
    assert Counter(row[:5] for row in packed_rows) == expected
    assert (
        count_sequences(packed_rows, 2048)
        <= 1.01 * sum(row.length for row in packed_rows) / 2048 + 1
    )


def test_edge_case_rows_produce_expected_pieces(spark, tokenizer_path):
    packed_rows = get_piece_placements(create_edge_case_documents_df(spark)).collect()
    assert Counter(row[:5] for row in packed_rows) == expected_pieces(
        make_edge_case_rows(), tokenizer_path
    )
    assert count_sequences(packed_rows, 2048)
    assert get_piece_placements(create_documents_df(spark, [])).isEmpty()


def test_underfilled_bins_are_merged_hierarchically(spark):
    pieces_df = create_df(spark, [(3, "mine")] * 1000, "length long, item string")
    packed_rows = (
        Packer(capacity=1000, node_items=16, fan_in=4).pack(pieces_df).collect()
    )
    assert [row.item for row in packed_rows] == ["mine"] * 1000
    assert count_sequences(packed_rows, 1000) <= 5


def test_packed_sequences_decode_to_original_texts(spark, tokenizer_path):
    texts = {n: generate_text(n, 1 + n % 40) for n in range(150)}
    pieces_df = tokenize_pieces(
        create_documents_df(spark, texts.items()), tokenizer_path, capacity=64
    )
    packed_df = Packer(capacity=64, node_items=64, fan_in=4).pack(pieces_df)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    tokens_by_doc = defaultdict(list)
    for row in packed_df.orderBy("piece").collect():
        tokens_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    decode = Tokenizer.from_file(tokenizer_path).decode
    assert {
        doc_id: decode(tokens[:-1]) for doc_id, tokens in tokens_by_doc.items()
    } == texts


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(Exception, match="length from 0 to 8"):
        Packer(capacity=8).pack(create_df(spark, [(9,)], "length long"))
