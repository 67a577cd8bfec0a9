"""Incrementally maintain join aggregates as the source tables receive inserts and deletes."""

from livetally.model import (
    CUSTOMER,
    LINEITEM,
    ORDER,
    RELATIONS,
    Book,
    Relation,
    RevenueView,
)

__all__ = [
    "CUSTOMER",
    "LINEITEM",
    "ORDER",
    "RELATIONS",
    "Book",
    "Relation",
    "RevenueView",
]
