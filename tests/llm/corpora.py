"""Small synthetic test corpora and pure-Python reference implementations of shared logic."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Hashable, Iterable, Mapping
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names the operators use for their own output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row doc node root word bits rank item size score predicted host words detections rate copies"
    " posteriors spans cut stays count shard slot fingerprint label removed n_words kept col"
).split()


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi nu re sa ti vo"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Return the text with the words at the given positions replaced."""
    words = text.split(" ")
    return " ".join(
        f"other{i}" if i in positions else word for i, word in enumerate(words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "One",
    "two WORDS",
    "Ünï cödé İ K 漢字 \U0001f600 é \x00 \x1c\x85 end",
    "a b a b a b\r\n\r\na b a b a b\r\n#*$%&|<>",
    "x" * 40_000,
    generate_text(1, 30_000),
    generate_text(2, 80),
    generate_text(2, 80),
]


def create_df(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from (ID, text) pairs, with null metadata in some rows."""
    rows_with_metadata = (
        (
            doc_id,
            text,
            *(("en", "web", len(text or "")) if (doc_id or 0) % 3 else (None,) * 3),
        )
        for doc_id, text in rows
    )
    return create_df(
        spark,
        rows_with_metadata,
        "doc_id long, text string, lang string, source string, n_chars long",
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return the edge-case texts, a duplicate row, an ID with two texts, and rows with null IDs."""
    duplicate_id_rows = [(50, generate_text(3, 60))] * 2 + [
        (51, generate_text(4, 60)),
        (51, generate_text(5, 60)),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *duplicate_id_rows,
        (None, generate_text(6, 60)),
        (None, generate_text(2, 80)),
    ]


def create_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    return create_documents_df(spark, make_edge_case_rows()).withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def sliding_windows(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_components_brute_force(
    values: Mapping[int, Hashable], are_similar: Callable[..., bool]
) -> dict[int, int]:
    similar_pairs = (
        pair for pair in combinations(values, 2) if are_similar(*map(values.get, pair))
    )
    return find_connected_components(values, similar_pairs)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
