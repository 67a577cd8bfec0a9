"""Word hashing helpers and an Arrow UDF wrapper for applying them to a text column.

Words are delimited by ASCII whitespace. Texts are passed to the UDF as UTF-8 bytes, so ``split``
splits only on ASCII whitespace and ``lower`` affects only A to Z.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# The odd multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def apply_text_udf(
    func: Callable[[bytes], object], return_type: str, column: str = "text"
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, converting one text to Python at a time."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], arrow_type)

    return F.arrow_udf(apply, return_type)(text_or_empty(column).cast("binary"))


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def remix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Derive new hashes by mixing the bits of existing ones."""
    mixed = (hashes ^ (hashes >> np.uint64(32))) * _MIX_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes in O(log width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = remix_hashes(hashes[:-step] * _GOLDEN_RATIO_64 + hashes[step:])
        current_width += step
    return hashes


def hash_shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Like ``hash_windows``, but treat fewer than ``width`` words as a single shingle."""
    return hash_windows(hashes, min(width, len(hashes)))
