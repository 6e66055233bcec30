"""Parse typed values from page text, URLs and CSV fields. Invalid input returns null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidlens.schemas import MONEY

# Patterns end in \z because $ would also accept a trailing line break.
_WHITESPACE = r"\p{IsWhite_Space}*+"
_DISPLAYED_MONEY = rf"(?s)\A{_WHITESPACE}.([0-9,.]++){_WHITESPACE}\z"
_COUNTDOWN = rf"\A{_WHITESPACE}([0-9]+):([0-9]+):([0-9]+){_WHITESPACE}\z"
_TIMESTAMP = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def is_digits(text: Column) -> Column:
    """Check whether ``text`` is non-empty and contains only the digits 0-9."""
    return text.rlike(r"\A[0-9]+\z")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def unsigned_int(text: Column) -> Column:
    """Parse a 32-bit integer written without a sign or whitespace."""
    return F.when(is_digits(text), text.try_cast("int"))


def plain_money(text: Column) -> Column:
    """Parse an unsigned amount with at most two decimal places, such as ``12`` or ``0.1``."""
    return F.when(text.rlike(r"\A[0-9]+(?:\.[0-9]{1,2})?\z"), text.try_cast(MONEY))


def shown_money(text: Column) -> Column:
    """Parse a formatted amount such as `` $1,299.00 ``; null if it would need rounding."""
    number = F.replace(F.regexp_extract(text, _DISPLAYED_MONEY, 1), F.lit(","))
    return F.regexp_extract(number, r"\A[0-9]+(?:\.[0-9]{1,2}0*)?\z", 0).try_cast(MONEY)


def countdown_seconds(text: Column) -> Column:
    """Convert ``hours:minutes:seconds`` to seconds. Components may exceed their usual range."""
    hours, minutes, seconds = (
        F.regexp_extract(text, _COUNTDOWN, part).try_cast("int").cast("long")
        for part in (1, 2, 3)
    )
    # A failed cast is far more expensive than the extra regex match.
    return F.when(
        text.rlike(_COUNTDOWN), (hours * 3600 + minutes * 60 + seconds).try_cast("int")
    )


def clock_time(text: Column) -> Column:
    """Parse a valid timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format."""
    return F.when(text.rlike(_TIMESTAMP), text.try_cast("timestamp_ntz"))


def true_or_false(text: Column) -> Column:
    """Parse ``true`` or ``false`` as a boolean, ignoring case."""
    return F.when(F.lower(text) == "true", True).when(F.lower(text) == "false", False)


def link_pieces(link: Column) -> Column:
    """Parse ``...auction-<auction_id>US-<item_id>-<item_name>`` to a struct; null if malformed."""
    parts = F.split(link, "-", 4)
    id_with_country, item_id, item_name = (F.get(parts, index) for index in (1, 2, 3))
    auction_id = F.left(id_with_country, F.length(id_with_country) - 2)
    return F.when(
        item_name.isNotNull() & is_digits(auction_id) & (item_id != ""),
        F.struct(
            auction_id.alias("auction_id"),
            item_id.alias("item_id"),
            null_if_empty(item_name).alias("item_name"),
        ),
    )


def is_auction_link(link: Column) -> Column:
    """Check whether :func:`link_pieces` accepts ``link``, without splitting it."""
    return link.rlike(r"\A[^-]*+-[0-9]+[^-]{2}-[^-]++-")


def reversed_number(digits: Column) -> Column:
    """Reverse the digits of a number of any length, so ``123450`` becomes ``54321``."""
    reversed_digits = F.reverse(F.btrim(digits, F.lit("0")))
    return F.when(
        is_digits(digits), F.coalesce(null_if_empty(reversed_digits), F.lit("0"))
    )
