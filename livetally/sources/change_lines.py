"""Parse and encode change lines: ``|``-delimited fields followed by an optional op.

There is no header, quoting or trimming, and trailing empty fields are ignored. A line is
*malformed* if one of its core fields is missing or does not parse, or if it is a customer line
whose op is unknown. Other fields that do not parse become null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livetally.functions.fields import (
    format_field,
    parse_field,
    split_fields,
    strip_trailing_empty_fields,
)
from livetally.model import CUSTOMER, RELATIONS, Book, Relation, RevenueView
from livetally.operators.changelog import WEIGHT, union_all


class MalformedLineError(ValueError):
    """Raised when a job in strict mode encounters a malformed line."""


def _parse_op(relation: Relation) -> str:
    """Return a SQL expression that evaluates to INSERT, DELETE, or null for an unknown op.

    A customer line has an op if exactly one field follows its columns. Any other line is a delete
    if its last field is DELETE, regardless of that field's position.
    """
    if relation is CUSTOMER:
        suffix = strip_trailing_empty_fields(f"get(_fields, {len(relation.fields)})")
        return f"""CASE WHEN {suffix} IN ('INSERT', 'DELETE') THEN {suffix}
                        WHEN nvl({suffix}, '') = '' OR contains({suffix}, '|') THEN 'INSERT' END"""
    # contains() is only an optimization: it short-circuits the slower check for most lines.
    is_delete = f"contains(raw_line, 'DELETE') AND {strip_trailing_empty_fields('raw_line')} LIKE '%|DELETE'"
    return f"if({is_delete}, 'DELETE', 'INSERT')"


def parse_lines(
    lines: DataFrame, relation: Relation, columns: Sequence[str] | None = None
) -> DataFrame:
    """Parse each ``raw_line``, adding typed ``columns``, ``op``, ``weight`` and ``bad_column``.

    ``columns`` must include the core columns and defaults to all. ``bad_column`` names the first
    column that fails validation, and is null for well-formed lines.
    """
    field_indexes = {name: relation.place(name) for name in columns or relation.fields}
    field_exprs = [
        f"{parse_field(f'get(_fields, {index})', relation.fields[name])} AS {name}"
        for name, index in field_indexes.items()
    ]
    field_exprs.append(f"{_parse_op(relation)} AS op")
    num_fields = (
        len(relation.fields)
        if relation is CUSTOMER
        else max(field_indexes.values()) + 1
    )
    split_lines = lines.selectExpr(
        "*", f"{split_fields('raw_line', num_fields)} AS _fields"
    )
    # The generator blocks predicate pushdown, which would split and parse the line again per filter.
    parsed = split_lines.selectExpr(
        *lines.columns, f"inline(array(struct({', '.join(field_exprs)})))"
    )
    null_checks = " ".join(
        f"WHEN {name} IS NULL THEN '{name}'" for name in (*relation.core, "op")
    )
    return parsed.selectExpr(
        "*",
        f"if(op = 'DELETE', -1, 1) AS {WEIGHT}",
        f"CASE {null_checks} END AS bad_column",
    )


def filter_well_formed(parsed: DataFrame) -> DataFrame:
    """Return the well-formed records, dropping ``raw_line`` and ``bad_column``."""
    return parsed.filter("bad_column IS NULL").drop("raw_line", "bad_column")


def _sql_map(entries: Mapping[str, int | str]) -> str:
    return (
        "map("
        + ", ".join(f"{key!r}, {value!r}" for key, value in entries.items())
        + ")"
    )


def get_malformed_lines(parsed: DataFrame, origin_columns: Sequence[str]) -> DataFrame:
    """Return malformed lines from tagged, parsed input with their feed, origin, text and error."""
    field_indexes = {
        name: relation.place(name) for relation in RELATIONS for name in relation.core
    }
    fields_expr = split_fields("raw_line", max(field_indexes.values()) + 1)
    bad_value_expr = f"get({fields_expr}, {_sql_map(field_indexes)}[bad_column])"
    feed_map = _sql_map({relation.name: relation.feed for relation in RELATIONS})
    return parsed.filter("bad_column IS NOT NULL").selectExpr(
        f"{feed_map}[relation] AS source",
        *origin_columns,
        "raw_line",
        "bad_column",
        f"""CASE WHEN bad_column = 'op' THEN 'unknown_op'
                 WHEN {bad_value_expr} != '' THEN 'unparsable'
                 ELSE 'missing' END AS reason""",
    )


def raise_on_malformed(malformed_lines: DataFrame) -> None:
    """Raise ``MalformedLineError`` with a sample row if ``malformed_lines`` is not empty."""
    sample_row = malformed_lines.first()
    if sample_row is not None:
        raise MalformedLineError(f"malformed change line: {sample_row.asDict()}")


def decode_lines(
    lines: DataFrame, relation: Relation, columns: Sequence[str] | None = None
) -> DataFrame:
    """Parse lines into typed, signed records, dropping malformed lines."""
    return filter_well_formed(parse_lines(lines, relation, columns))


def parse_book(raw_lines: Book, view: RevenueView) -> DataFrame:
    """Parse a revenue job's three inputs into one narrow DataFrame that is cheap to materialize.

    It contains the core columns of records matching the view and the raw text of malformed lines.
    Use ``book_records`` and ``get_malformed_lines`` to separate them.
    """

    def parse_relation(lines: DataFrame, relation: Relation) -> DataFrame:
        parsed = parse_lines(lines, relation, relation.core)
        filtered = parsed.filter(
            f"bad_column IS NOT NULL OR {view.condition(relation)}"
        ).drop("op")
        return relation.tag(
            filtered.withColumn("raw_line", F.expr("nvl2(bad_column, raw_line, NULL)"))
        )

    return union_all(raw_lines.map(parse_relation))


def book_records(parsed: DataFrame) -> Book:
    return Book.untag(filter_well_formed(parsed))


def encode_line(relation: Relation) -> str:
    """Return a SQL expression that encodes a signed row with all its columns as a change line."""
    field_exprs = [
        format_field(name, sql_type) for name, sql_type in relation.fields.items()
    ]
    return f"concat_ws('|', {', '.join(field_exprs)}, if({WEIGHT} < 0, 'DELETE', 'INSERT'), '')"
