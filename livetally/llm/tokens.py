"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Pre-tokenization pattern that byte-level BPE applies before merging.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# The pattern above always splits before a single space, so it is safe to chunk the text there.
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_CHUNK_CHARS = 1 << 14


def _byte_level_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE with ids in merge order, else return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        model.get("type") != "BPE"
        or config["normalizer"]
        or any(map(model.get, unsupported_options))
    ):
        return None
    split_settings = (
        pre_tokenizer.get("type"),
        pre_tokenizer.get("add_prefix_space"),
        pre_tokenizer.get("use_regex"),
    )
    if split_settings != ("ByteLevel", False, True):
        return None
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merge_ids != list(range(256, 256 + len(merge_ids))):
        return None
    # The vocabulary maps printable bytes to themselves and the rest to code points from U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unicode_to_byte = dict(
        enumerate(sorted(set(range(256)).difference(printable)), start=0x100)
    )
    return {
        token.translate(unicode_to_byte).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if rank < 256 + len(merge_ids)
    }


def build_token_encoder(spark: SparkSession, path: str) -> Callable[[str], list[int]]:
    """Build a function that encodes text on executors. Only the driver needs the tokenizer file.

    No special tokens are added, and special token strings in the input are encoded as ordinary
    text. Plain byte-level BPE uses ``tiktoken``, which produces the same ids six times faster.
    """
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    ranks = _byte_level_ranks(json.loads(tokenizer_json))
    encoding = ranks and tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    broadcast_json, broadcast_encoding = map(
        spark.sparkContext.broadcast, (tokenizer_json, encoding)
    )
    fallback_tokenizer = None

    def encode_fallback(text: str) -> list[int]:
        nonlocal fallback_tokenizer
        fallback_tokenizer = fallback_tokenizer or _load_plain_tokenizer(
            broadcast_json.value
        )
        return fallback_tokenizer.encode(text, add_special_tokens=False).ids

    def encode_with_tiktoken(text: str) -> list[int]:
        ids = []
        for chunk in _iter_chunks(text):
            # A very long run without a space would overflow tiktoken's regex engine.
            is_within_limit = len(chunk) <= 2 * _CHUNK_CHARS
            ids += (
                broadcast_encoding.value.encode_ordinary(chunk)
                if is_within_limit
                else encode_fallback(chunk)
            )
        return ids

    return encode_with_tiktoken if encoding else encode_fallback


def _load_plain_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _iter_chunks(text: str) -> Iterator[str]:
    start = 0
    while space_match := _SINGLE_SPACE.search(text, start + _CHUNK_CHARS):
        yield text[start : space_match.start()]
        start = space_match.start()
    yield text[start:]
