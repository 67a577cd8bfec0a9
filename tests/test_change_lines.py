"""Test the text format for change records. All lines, including malformed ones, are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from livetally.functions.fields import parse_field
from livetally.functions.money import LINE_REVENUE
from livetally.model import CUSTOMER, LINEITEM, MONEY_TYPE, ORDER, RELATIONS
from livetally.plans.export import export_log
from livetally.sources.change_lines import (
    decode_lines,
    get_malformed_lines,
    parse_lines,
)
from livetally.sources.logs import read_changes, read_log
from livetally.storage.published import get_current_version_path
from tests.support import create_df, collect_row_counts, read_text_lines

SAMPLE_CUSTOMER = "1|N1|a|3|p|1.00|BUILDING|c"
SAMPLE_ORDER = "10|1|O|5.00|1995-03-01|p|k|0|c"
SAMPLE_LINEITEM = (
    "10|2|3|1|1.00|5.00|0.00|0.00|N|O|1995-04-01|1995-04-02|1995-04-03|i|m|c"
)

# Maps each line to its op or, if it is malformed, to the invalid column and rejection reason.
EXPECTED_OUTCOMES = {
    CUSTOMER: {
        SAMPLE_CUSTOMER: "INSERT",
        f"{SAMPLE_CUSTOMER}|": "INSERT",
        f"{SAMPLE_CUSTOMER}|INSERT": "INSERT",
        f"{SAMPLE_CUSTOMER}|DELETE": "DELETE",
        f"{SAMPLE_CUSTOMER}|DELETE|||": "DELETE",
        f"{SAMPLE_CUSTOMER}|extra|DELETE": "INSERT",
        f"{SAMPLE_CUSTOMER}||DELETE": "INSERT",
        f"{SAMPLE_CUSTOMER}|UPSERT": "op unknown_op",
        f"{SAMPLE_CUSTOMER}|DELETE ": "op unknown_op",
        "1|N1|a|3|p|1.00|BUILDING|DELETE": "INSERT",
        "1|N1|a|3|p|1.00|BUILDING||DELETE": "DELETE",
        "1|N1|a|zz|p|?|BUILDING": "INSERT",
        "1|N1|a|3|p|1.00||c|UPSERT": "c_mktsegment missing",
        "x|N1": "c_custkey unparsable",
        "": "c_custkey missing",
        "|||": "c_custkey missing",
    },
    ORDER: {
        f"{SAMPLE_ORDER}|": "INSERT",
        f"{SAMPLE_ORDER}|DELETE|": "DELETE",
        f"{SAMPLE_ORDER}|extra|DELETE": "DELETE",
        f"{SAMPLE_ORDER}|DELETE|extra": "INSERT",
        f"{SAMPLE_ORDER}|delete": "INSERT",
        f"{SAMPLE_ORDER}|UNDELETE": "INSERT",
        "10|1|O|5.00|1995-03-01|p|k|0|DELETE|": "DELETE",
        "10|1|O|5.00|1995-02-30|p|k|x": "o_orderdate unparsable",
        "10|1|O|5.00|1995-03-01|p|k|2147483648": "o_shippriority unparsable",
        "10|1|O|5.00|1995-03-01": "o_shippriority missing",
        "o_orderkey|o_custkey": "o_orderkey unparsable",
    },
    LINEITEM: {
        SAMPLE_LINEITEM: "INSERT",
        f"{SAMPLE_LINEITEM}|DELETE": "DELETE",
        "10|||||5|0||||1995-04-01|DELETE": "DELETE",
        SAMPLE_LINEITEM.replace("5.00", "5.001"): "l_extendedprice unparsable",
        SAMPLE_LINEITEM.replace("|", ","): "l_orderkey unparsable",
    },
}

FIELD_PARSING_CASES = {
    "bigint": {
        **{"007": 7, "+7": 7, "-9223372036854775808": -(2**63), "0" * 30 + "1": 1},
        **dict.fromkeys(
            [str(2**63), " 7", "7 ", "7\n", "7.0", "1e3", "7L", "٧", "-", ""]
        ),
    },
    MONEY_TYPE: {
        **{text: Decimal(text) for text in ["0.1", "+5", "-0.05", "9999999999999.99"]},
        **dict.fromkeys([".5", "5.", "0.125", "1e2", "1,5", "NaN", "0" * 13 + "1", ""]),
    },
    "date": {
        **{
            text: date.fromisoformat(text)
            for text in ["0001-01-01", "1582-10-10", "9999-12-31"]
        },
        **dict.fromkeys(
            ["0000-01-01", "1995-02-29", "1995-3-1", "1995", "1995-03-01 00:00", ""]
        ),
    },
    "string": {' a "b\\ ': ' a "b\\ ', "": None},
}


@pytest.mark.parametrize("relation", RELATIONS, ids=lambda relation: relation.name)
def test_classifies_lines_as_insert_delete_or_malformed(spark, relation):
    lines_df = create_df(
        spark, [(line,) for line in EXPECTED_OUTCOMES[relation]], "raw_line string"
    )
    for columns in (None, relation.core):
        parsed_df = parse_lines(lines_df, relation, columns)
        valid_df = parsed_df.filter("bad_column IS NULL").select("raw_line", "op")
        malformed_df = get_malformed_lines(relation.tag(parsed_df), [])
        malformed_df = malformed_df.selectExpr(
            "raw_line", "bad_column || ' ' || reason"
        )
        assert (
            dict(valid_df.union(malformed_df).collect()) == EXPECTED_OUTCOMES[relation]
        )


@pytest.mark.parametrize("sql_type", FIELD_PARSING_CASES)
def test_parse_field_requires_exact_format(spark, sql_type):
    raw_df = create_df(
        spark, [(text,) for text in FIELD_PARSING_CASES[sql_type]], "text string"
    )
    parsed_df = raw_df.selectExpr("text", parse_field("text", sql_type))
    assert dict(parsed_df.collect()) == FIELD_PARSING_CASES[sql_type]


def test_line_revenue_rounds_half_away_from_zero(spark):
    cases = [
        ("0.05", "0.10", "0.05"),
        ("-0.05", "0.10", "-0.05"),
        ("0.25", "0.50", "0.13"),
        ("7.00", "1.00", "0.00"),
        ("9999999999999.99", "-9999999999999.99", "100000000000009799999999999.99"),
    ]
    schema = (
        f"l_extendedprice {MONEY_TYPE}, l_discount {MONEY_TYPE}, expected decimal(38,2)"
    )
    line_items_df = create_df(
        spark, [tuple(map(Decimal, case)) for case in cases], schema
    )
    assert (
        line_items_df.filter(f"{LINE_REVENUE} IS DISTINCT FROM expected").collect()
        == []
    )


@pytest.mark.parametrize("relation", RELATIONS, ids=lambda relation: relation.name)
def test_changes_round_trip_through_export_and_decode(
    spark, awkward_dir, tmp_path, relation
):
    export_log(read_log(spark, awkward_dir, relation), relation, str(tmp_path))
    lines_df = spark.read.text(
        get_current_version_path(spark, str(tmp_path))
    ).selectExpr("value AS raw_line")
    columns = [*relation.core, "weight"]
    changes_df = read_changes(spark, awkward_dir, relation).select(columns)
    # Empty fields are parsed as missing, so the format cannot represent an empty segment.
    changes_df = (
        changes_df.filter("c_mktsegment != ''") if relation is CUSTOMER else changes_df
    )
    assert collect_row_counts(
        decode_lines(lines_df, relation).select(columns)
    ) == collect_row_counts(changes_df)


def test_export_sorts_daily_partitions_by_key_and_change_id(
    spark, awkward_dir, tmp_path
):
    lines = export_log(
        read_log(spark, awkward_dir, ORDER), ORDER, str(tmp_path)
    ).collect()
    lines.sort(key=lambda line: (int(line.raw_line.split("|")[0]), line.change_id))
    for day in {line.arrival_day for line in lines}:
        written_lines = read_text_lines(
            f"{get_current_version_path(spark, str(tmp_path))}/arrival_day={day}"
        )
        assert written_lines == [
            line.raw_line for line in lines if line.arrival_day == day
        ]
