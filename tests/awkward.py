"""Small test tables that concentrate every kind of data quality issue on a few keys.

All names, texts and malformed lines are synthetic test data.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from livetally.model import CUSTOMER, LINEITEM, MONEY_TYPE, ORDER, RELATIONS, Relation

_CUSTOMER_KEYS = [1, 1, 1, 2, 3, -4, 2**40]
_ORDER_KEYS = [10] * 7 + [0, -11, 2**63 - 1, *range(12, 24)]
_TEXTS = ["", " padded ", 'a "quote\\', "DELETE", "naïve 日本", "tab\there", None]
_LOG_TEXTS = [*_TEXTS, "two|fields", "two\r\nlines"]

_VALUES_BY_COLUMN = {
    "c_custkey": _CUSTOMER_KEYS,
    "c_mktsegment": ["BUILDING"] * 8 + ["building", "BUILDING ", "MACHINERY", ""],
    "c_nationkey": [0, 1, 2, 99, None],
    "o_orderkey": _ORDER_KEYS,
    "o_custkey": [*_CUSTOMER_KEYS, 404],
    "o_orderdate": [date(1995, 3, day) for day in (1, 14, 14, 14, 15, 20)]
    + [date(1994, 12, 31)],
    "o_shippriority": [0, 0, 0, -1],
    "l_orderkey": [*_ORDER_KEYS, 404],
    "l_extendedprice": [
        *map(Decimal, ["0.05", "10.10", "10.10", "-0.15", "9999999999999.99"])
    ],
    "l_discount": [*map(Decimal, ["0.10", "0.05", "1.00"])],
    "l_shipdate": [date(1995, 3, day) for day in (15, 16, 16, 23)]
    + [date(2099, 12, 31)],
}
_DEFAULT_VALUES_BY_TYPE = {
    "int": 7,
    "bigint": -8,
    "date": date(1996, 2, 29),
    MONEY_TYPE: Decimal("0.50"),
}

# Timestamps on both sides of the jobs' default cutoffs, plus one in New York's DST gap.
_ARRIVAL_TIMES = [
    datetime(2024, 3, 7, 0),
    datetime(2024, 3, 7, 12),
    datetime(2024, 3, 7, 12, 0, 0, 1),
    datetime(2024, 3, 7, 23, 59, 59, 999_999),
    datetime(2024, 3, 8),
    datetime(2024, 3, 8, 9, 30),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 3, 15),
]
_OPS = ["INSERT"] * 4 + ["DELETE"] * 3 + [None, "delete", "UPSERT"]
_ROW_COUNTS = {CUSTOMER: 60, ORDER: 160, LINEITEM: 300}

_CORRUPTIONS = [
    lambda line: "",
    lambda line: line[: len(line) // 3],
    lambda line: line.replace("|", ","),
    lambda line: " " + line,
    lambda line: "+00" + line,
    lambda line: line.replace("-03-", "-3-"),
    lambda line: line.replace(".10", ".1"),
    lambda line: line + "|||",
]


def _generate_row(rng: Random, relation: Relation, texts: list) -> dict:
    def get_candidate_values(name: str, sql_type: str) -> list:
        if name in _VALUES_BY_COLUMN:
            return _VALUES_BY_COLUMN[name]
        return (
            texts if sql_type == "string" else [_DEFAULT_VALUES_BY_TYPE[sql_type], None]
        )

    return {
        name: rng.choice(get_candidate_values(name, sql_type))
        for name, sql_type in relation.fields.items()
    }


def _changes(rng: Random, relation: Relation, texts: list) -> list[dict]:
    """Generate change records with random ops; about half repeat an earlier row."""
    rows = [_generate_row(rng, relation, texts)]
    while len(rows) < _ROW_COUNTS[relation]:
        rows.append(rng.choice([rng.choice(rows), _generate_row(rng, relation, texts)]))
    return [{**row, "op": rng.choice(_OPS)} for row in rows]


def _generate_log(rng: Random, relation: Relation) -> list[dict]:
    records = []
    for index, record in enumerate(_changes(rng, relation, _LOG_TEXTS)):
        arrived_at = rng.choice(_ARRIVAL_TIMES)
        changed_at = rng.choice(
            [None, arrived_at - timedelta(hours=rng.uniform(-5, 60))]
        )
        if rng.random() < 0.05:
            record[rng.choice(relation.core)] = None
        record.update(
            change_id=3 * index - 20, arrived_at=arrived_at, changed_at=changed_at
        )
        records += [record] * rng.choice([1] * 8 + [2, 3])
    rng.shuffle(records)
    return records


def _generate_feed(rng: Random, relation: Relation) -> list[dict]:
    lines = []
    for index, record in enumerate(_changes(rng, relation, _TEXTS)):
        line = "|".join(
            "" if value is None else str(value) for value in record.values()
        )
        if rng.random() < 0.15:
            line = rng.choice(_CORRUPTIONS)(line)
        delivery = rng.choice([1, 2, 6, 7, 12])
        lines.append({"line_id": index, "delivery": delivery, "raw_line": line})
    valid_line = "1|2|3|4|1995-03-01|6|0|0|INSERT" + "||1995-04-01" * (
        relation is LINEITEM
    )
    lines.append({"line_id": -1, "delivery": 9, "raw_line": valid_line})
    rng.shuffle(lines)
    return lines


def _generate_static_tables(rng: Random) -> dict[str, list[dict]]:
    before_cutoff = datetime(1995, 3, 14, 23, 59)
    after_cutoff = datetime(1995, 3, 16)
    timestamps = [before_cutoff, datetime(1995, 3, 15, 12), after_cutoff, None]
    prices = [
        1.005,
        2.675,
        0.15,
        -0.15,
        10.1,
        999_999_999_999.994,
        1e12,
        float("nan"),
        None,
    ]
    return {
        "customer": [
            {"c_custkey": key, "c_mktsegment": segment}
            for key, segment in enumerate(["BUILDING", "BUILDING", "building", None])
        ],
        "orders": [
            {
                "o_orderkey": key,
                "o_custkey": rng.choice([0, 0, 1, 1, 2, 3, None]),
                "o_orderdate": rng.choice(timestamps + [before_cutoff] * 6),
            }
            for key in range(40)
        ],
        "lineitem": [
            {
                "l_orderkey": rng.randrange(45),
                "l_extendedprice": rng.choice(prices),
                "l_discount": rng.choice([0.1, 0.045, 1.0, 0.5, float("inf"), None]),
                "l_shipdate": rng.choice(timestamps + [after_cutoff] * 6),
            }
            for _ in range(400)
        ],
    }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    views = [
        ("BUILDING", date(1995, 3, 15)),
        ("BUILDING", date(1995, 3, 15)),
        ("BUILDING", date(1995, 3, 22)),
        ("", date(1995, 3, 2)),
        (None, date(1995, 3, 15)),
        ("MACHINERY", None),
    ]
    return {
        **{relation.log: _generate_log(rng, relation) for relation in RELATIONS},
        **{relation.feed: _generate_feed(rng, relation) for relation in RELATIONS},
        **_generate_static_tables(rng),
        "revenue_views": [
            {"view_id": view_id, "segment": segment, "cutoff": cutoff}
            for view_id, (segment, cutoff) in enumerate(views, start=-1)
        ],
        "nation": [
            {"n_nationkey": n, "n_name": f"N{n}", "n_regionkey": n % 2}
            for n in range(3)
        ],
        "region": [{"r_regionkey": n, "r_name": f"R{n}"} for n in range(2)],
    }
