"""Data model for the order book: its three relations and the revenue query parameters."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from livetally.operators.changelog import union_all

MONEY_TYPE = "decimal(15,2)"
TOTAL_TYPE = "decimal(38,2)"

# Grouping columns for the revenue aggregation.
GROUP_KEYS = ("l_orderkey", "o_orderdate", "o_shippriority")


@dataclass(frozen=True, eq=False)
class Relation:
    """One table of the order book.

    ``fields`` maps column names to types, in change file order. ``core`` lists the columns that
    revenue depends on, which together identify a row. ``rank`` orders records from different
    relations that arrive together, parents first.
    """

    name: str
    rank: int
    fields: dict[str, str]
    core: tuple[str, ...]

    @property
    def key(self) -> str:
        return self.core[0]

    @property
    def log(self) -> str:
        return f"{self.name}_log"

    @property
    def feed(self) -> str:
        return f"{self.name}_feed"

    def place(self, column: str) -> int:
        """Return the zero-based field index of ``column`` in a change record."""
        return list(self.fields).index(column)

    def schema(self, columns: Sequence[str] | None = None) -> str:
        """Return the DDL schema string for ``columns``, or for all columns by default."""
        return ", ".join(
            f"{name} {self.fields[name]}" for name in columns or self.fields
        )

    def tag(self, df: DataFrame) -> DataFrame:
        """Add a ``relation`` column so the rows can be unioned with those of other relations."""
        return df.selectExpr(f"'{self.name}' AS relation", "*")

    def pick(self, tagged: DataFrame) -> DataFrame:
        """Filter tagged rows to this relation and drop the other relations' columns."""
        other_cols = [
            name for other in RELATIONS if other is not self for name in other.core
        ]
        return tagged.filter(f"relation = '{self.name}'").drop("relation", *other_cols)


CUSTOMER = Relation(
    name="customer",
    rank=0,
    fields={
        "c_custkey": "bigint",
        "c_name": "string",
        "c_address": "string",
        "c_nationkey": "int",
        "c_phone": "string",
        "c_acctbal": MONEY_TYPE,
        "c_mktsegment": "string",
        "c_comment": "string",
    },
    core=("c_custkey", "c_mktsegment"),
)

ORDER = Relation(
    name="order",
    rank=1,
    fields={
        "o_orderkey": "bigint",
        "o_custkey": "bigint",
        "o_orderstatus": "string",
        "o_totalprice": MONEY_TYPE,
        "o_orderdate": "date",
        "o_orderpriority": "string",
        "o_clerk": "string",
        "o_shippriority": "int",
        "o_comment": "string",
    },
    core=("o_orderkey", "o_custkey", "o_orderdate", "o_shippriority"),
)

LINEITEM = Relation(
    name="lineitem",
    rank=2,
    fields={
        "l_orderkey": "bigint",
        "l_partkey": "bigint",
        "l_suppkey": "bigint",
        "l_linenumber": "int",
        "l_quantity": MONEY_TYPE,
        "l_extendedprice": MONEY_TYPE,
        "l_discount": MONEY_TYPE,
        "l_tax": MONEY_TYPE,
        "l_returnflag": "string",
        "l_linestatus": "string",
        "l_shipdate": "date",
        "l_commitdate": "date",
        "l_receiptdate": "date",
        "l_shipinstruct": "string",
        "l_shipmode": "string",
        "l_comment": "string",
    },
    core=("l_orderkey", "l_extendedprice", "l_discount", "l_shipdate"),
)

RELATIONS = (CUSTOMER, ORDER, LINEITEM)


class ForeignKey(NamedTuple):
    """``column`` of ``child`` references the key of ``parent``."""

    parent: Relation
    child: Relation
    column: str


FOREIGN_KEYS = (
    ForeignKey(CUSTOMER, ORDER, "o_custkey"),
    ForeignKey(ORDER, LINEITEM, "l_orderkey"),
)


class Book(NamedTuple):
    """One DataFrame per relation, batch or streaming."""

    customers: DataFrame
    orders: DataFrame
    lines: DataFrame

    @classmethod
    def of(cls, factory: Callable[[Relation], DataFrame]) -> Book:
        return cls(*map(factory, RELATIONS))

    @classmethod
    def untag(cls, tagged: DataFrame) -> Book:
        return cls.of(lambda relation: relation.pick(tagged))

    def map(self, transform: Callable[[DataFrame, Relation], DataFrame]) -> Book:
        return Book(*map(transform, self, RELATIONS))

    def tagged(self) -> DataFrame:
        """Union all relations into one tagged DataFrame. The inverse of ``untag``."""
        return union_all(self.map(lambda df, relation: relation.tag(df)))


@dataclass(frozen=True)
class RevenueView:
    """Unshipped revenue of one market segment: ordered before the cutoff date, shipped after it."""

    segment: str = "BUILDING"
    cutoff: date = date(1995, 3, 15)

    def condition(self, relation: Relation) -> str:
        """Return the relation's SQL filter predicate, which applies to both inserts and deletes."""
        if relation is CUSTOMER:
            escaped = self.segment.replace("\\", "\\\\").replace("'", "\\'")
            return f"c_mktsegment = '{escaped}'"
        if relation is ORDER:
            return f"o_orderdate < DATE '{self.cutoff.isoformat()}'"
        return f"l_shipdate > DATE '{self.cutoff.isoformat()}'"

    def select(self, df: DataFrame, relation: Relation) -> DataFrame:
        return df.filter(self.condition(relation))


DEFAULT_VIEW = RevenueView()
