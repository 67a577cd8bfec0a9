"""Format and parse order totals in the text format that downstream consumers expect."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from livetally.model import TOTAL_TYPE

# The line template, and the field name and type for each placeholder.
_LINE_TEMPLATE = "RealTimeResult(isValid=%s, l_orderkey=%s, o_orderdate=%s, o_shippriority=%s, revenue=%s)"
_FIELD_TYPES = {
    "valid": "boolean",
    "l_orderkey": "bigint",
    "o_orderdate": "date",
    "o_shippriority": "int",
    "revenue": TOTAL_TYPE,
}
_PATTERN = (
    "^"
    + _LINE_TEMPLATE.replace("(", r"\(").replace(")", r"\)").replace("%s", "([^,)]+)")
    + "$"
)


def format_result(revenue: str = "revenue", valid: str = "true") -> Column:
    """Format the result line for the row's group. ``revenue`` and ``valid`` are SQL expressions."""
    overrides = {"revenue": revenue, "valid": valid}
    field_exprs = ", ".join(
        f"cast(cast({overrides.get(name, name)} AS {sql_type}) AS string)"
        for name, sql_type in _FIELD_TYPES.items()
    )
    return F.expr(f"format_string('{_LINE_TEMPLATE}', {field_exprs})")


def parse_result(line: str) -> Column:
    """Parse the column ``line`` into a struct of result fields. A malformed line fails the job."""
    field_exprs = ", ".join(
        f"cast(regexp_extract({line}, r'{_PATTERN}', {group_index}) AS {sql_type}) AS {name}"
        for group_index, (name, sql_type) in enumerate(_FIELD_TYPES.items(), start=1)
    )
    error_expr = f"raise_error(concat('not a result line: ', {line}))"
    return F.expr(
        f"if({line} RLIKE r'{_PATTERN}', struct({field_exprs}), {error_expr})"
    )
