"""SQL expressions for exact monetary arithmetic. Values are rounded half away from zero."""

from __future__ import annotations

from livetally.model import MONEY_TYPE, TOTAL_TYPE

EXACT_LINE_REVENUE = "l_extendedprice * (1 - l_discount)"

# Round each line item to cents before summing, so a delete subtracts exactly what the
# insert added.
LINE_REVENUE = f"cast({EXACT_LINE_REVENUE} AS {TOTAL_TYPE})"


def is_valid_amount(amount: str) -> str:
    """Check that a floating-point amount is small enough for cent precision. NaN is invalid."""
    return f"({amount} > -1e12 AND {amount} < 1e12)"


def to_cents(amount: str) -> str:
    """Round a floating-point amount to cents, using its shortest decimal representation."""
    return f"try_cast({amount} AS {MONEY_TYPE})"
