"""Exact conversions between prices and cents. Each bid raises the price by one cent."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidlens.rules import PRICE_STEP
from bidlens.schemas import MONEY, MONEY_TOTAL


def to_cents(price_col: str) -> Column:
    """Convert a price column to integer cents."""
    return (F.col(price_col) * 100).cast("long")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal price."""
    return (cents.cast("decimal(14,0)") * F.lit(PRICE_STEP)).cast(MONEY)


def total_bid_cost(bid_count: Column, bid_cost: Decimal | float | str) -> Column:
    """Compute the total cost of ``bid_count`` bids using decimal arithmetic."""
    return (bid_count * F.lit(Decimal(str(bid_cost)))).cast(MONEY_TOTAL)


def cent_bitmap_bucket(cents: Column) -> Column:
    """Return the bitmap bucket index for ``cents``. Each bucket covers 64 consecutive values."""
    return F.shiftright(cents, 6)


def cent_bitmask(cents: Column) -> Column:
    """Return the bitmask for ``cents`` within its :func:`cent_bitmap_bucket`."""
    position = cents.bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def price_bitmap_bucket(price_col: str) -> Column:
    """Return the bitmap bucket index for a price. Each bucket covers 64 consecutive prices.

    With :func:`price_bitmask` this packs a set of prices into a few integers, which ``bit_or``
    merges and ``bit_count`` counts exactly. An auction's prices are dense, so this shuffles far
    less data than a distinct count.
    """
    return cent_bitmap_bucket(to_cents(price_col))


def price_bitmask(price_col: str) -> Column:
    """Return the bitmask for a price within its :func:`price_bitmap_bucket`."""
    return cent_bitmask(to_cents(price_col))
