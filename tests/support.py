"""Test helpers for writing small tables and comparing query results against DuckDB."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from livetally.definitions import get_query_sql
from livetally.model import MONEY_TYPE, RELATIONS, TOTAL_TYPE
from livetally.settings import LOOKUP_RATIO, SLICE_ROWS, SMALL_BYTES
from livetally.sources.feeds import FEED_SCHEMA
from livetally.sources.logs import get_log_schema

# Settings that force the large-input code paths, even for a few rows.
LARGE_INPUT_SETTINGS = {SMALL_BYTES.key: 0, SLICE_ROWS.key: 8, LOOKUP_RATIO.key: 0}

TABLE_SCHEMAS = {
    **{relation.log: get_log_schema(relation) for relation in RELATIONS},
    **{relation.feed: FEED_SCHEMA for relation in RELATIONS},
    "revenue_views": "view_id bigint, segment string, cutoff date",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "region": "r_regionkey int, r_name string",
    "customer": "c_custkey bigint, c_mktsegment string",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
    "lineitem": (
        "l_orderkey bigint, l_extendedprice double, l_discount double, l_shipdate timestamp_ntz"
    ),
}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY_TYPE: pa.decimal128(15, 2),
    TOTAL_TYPE: pa.decimal128(38, 2),
}
_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def new_session_with_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> SparkSession:
    """Create a new session with the given config overrides."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def _to_arrow_schema(schema: str) -> pa.Schema:
    columns = (column.split() for column in schema.split(", "))
    return pa.schema((name, _ARROW_TYPES[sql_type]) for name, sql_type in columns)


def create_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow, so its tasks do not need Python workers."""
    arrow_schema = _to_arrow_schema(schema)
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema)


def write_tables(base_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Append one Parquet file to each table under ``base_dir``; missing columns are null."""
    for name, rows in tables.items():
        schema = _to_arrow_schema(TABLE_SCHEMAS[name])
        table_dir = base_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part = len(list(table_dir.iterdir()))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_dir / f"part-{part}.parquet"
        )
    return str(base_dir)


def run_sql(sql: str, tables_dir: str | Path) -> tuple[list[tuple[str, str]], Counter]:
    """Run ``sql`` in DuckDB and return its Spark-style dtypes and a multiset of its rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(tables_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        result = connection.sql(sql)
        types = (
            _SPARK_TYPES.get(name, name.lower()) for name in map(str, result.types)
        )
        return list(zip(result.columns, types)), Counter(result.fetchall())


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def assert_matches_sql_definition(
    result_df: DataFrame, query: Callable, tables_dir: str | Path
) -> Counter:
    """Assert that a query's schema and rows match its SQL definition, and return the rows."""
    expected_dtypes, expected = run_sql(get_query_sql(query), tables_dir)
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} instead of {expected_dtypes}"
    actual = collect_row_counts(result_df)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert actual == expected, f"extra rows: {extra[:3]}, missing rows: {missing[:3]}"
    return actual


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def read_text_lines(directory: str | Path) -> list[str]:
    """Read the lines of all part files under ``directory``, in path order."""
    parts = sorted(Path(directory).rglob("part-*.txt"))
    return [
        line for part in parts for line in part.read_bytes().decode().split("\n")[:-1]
    ]


def run_cases_concurrently(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[dict[str, Future]]:
    """Submit ``check`` with the parameters of each test using the calling module-scoped fixture.

    Query planning dominates the runtime on tiny inputs, so running jobs concurrently is much faster.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {test.name: pool.submit(check, **test.callspec.params) for test in tests}
    pool.shutdown(cancel_futures=True)
