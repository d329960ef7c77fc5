"""Scalar column expressions.

All are built from Spark's own functions, so they stay inside whole-stage
code generation and never send a row through Python.  Parsers here never
fail a job on malformed text: they give NULL instead, whatever the ANSI
setting of the session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Money is summed as an exact decimal with 8 places and cast to double once,
# at the output: double sums depend on the order partitions are combined in,
# so the same data could give totals differing in the last digits.
MONEY = T.DecimalType(24, 8)

# A date-time as the order feeds write it: a date, 'T' or a space, a
# 24-hour time with seconds, an optional fraction of a second and an optional
# zone (Z or +hh:mm / -hh:mm).  Hours, minutes and seconds are range checked
# here; the calendar date itself is checked by parsing it.
DATE_TIME_TEXT = (
    r"^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    r"(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?\z"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def order_date_from_text(text: str | Column) -> Column:
    """Calendar date written at the start of a date-time text.

    The date is taken as written, with no shift for a zone suffix: the
    placement day as the customer saw it.  Text that is not a complete, valid
    date-time ('2025-02-30T10:00:00', '31/12/2025 10:00', '', 'N/A') gives
    NULL.
    """
    t = _col(text)
    return F.when(t.rlike(DATE_TIME_TEXT), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def timestamp_from_text(text: str | Column, fmt: str) -> Column:
    """Parse text with a datetime pattern as a UTC instant; NULL when it does not fit.

    The text is read as UTC whatever the session time zone is, by pinning
    an explicit offset before parsing.
    """
    t = _col(text)
    return F.try_to_timestamp(F.concat(t, F.lit("+00:00")), F.lit(fmt + "XXX"))


def utc_timestamp_from_text(text: str | Column) -> Column:
    """Event time text ``yyyy-MM-ddTHH:mm:ss`` with optional ``.SSS`` and ``Z``, as UTC."""
    t = _col(text)
    bare = F.regexp_replace(t, r"Z\z", "")
    return timestamp_from_text(bare, "yyyy-MM-dd'T'HH:mm:ss[.SSS]")


def instant_from_text(text: str | Column) -> Column:
    """The instant that a complete, valid date-time text names; NULL for any other text.

    Without a zone the text is read as UTC, whatever the session time zone; digits
    beyond a millionth of a second are cut.
    """
    t = _col(text)
    local = F.concat(F.regexp_replace(t, r"(Z|[+-]\d{2}:\d{2})\z", ""), F.lit("Z")).try_cast("timestamp")
    sign = F.substring(t, -6, 1)
    minutes = F.substring(t, -5, 2).try_cast("long") * 60 + F.substring(t, -2, 2).try_cast("long")
    east = F.when(sign == "+", minutes).when(sign == "-", -minutes).otherwise(0)
    return F.when(t.rlike(DATE_TIME_TEXT), F.timestamp_micros(F.unix_micros(local) - east * 60_000_000))


def utc_date_from_text(text: str | Column) -> Column:
    """UTC calendar date of an event time text; NULL when the text is unreadable.

    Taken from the text rather than by converting the instant, so it does
    not depend on the session time zone.
    """
    t = _col(text)
    return F.when(utc_timestamp_from_text(t).isNotNull(), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def line_amount(quantity: str | Column = "quantity",
                unit_price: str | Column = "unit_price") -> Column:
    """Revenue of one order line: quantity times unit price.

    NULL when either is NULL, so sums only count lines that have both.
    """
    return _col(quantity).cast("double") * _col(unit_price)


def money_parts(amount: str | Column) -> Column:
    """Aggregate: a sum of money amounts that can be summed further.

    ``exact`` is the sum of the amounts that fit the decimal, ``beyond`` the
    double sum of those that do not (very large ones, NaN and infinity).
    """
    exact = _col(amount).try_cast(MONEY)
    beyond = F.when(exact.isNull(), _col(amount).cast("double"))
    return F.struct(F.sum(exact).alias("exact"), F.sum(beyond).alias("beyond"))


def money_total(parts: str | Column) -> Column:
    """Aggregate: the double total of sums made by :func:`money_parts`."""
    exact = F.sum(_col(parts)["exact"]).cast("double")
    beyond = F.sum(_col(parts)["beyond"])
    return F.coalesce(exact + beyond, exact, beyond)


def money_sum(amount: str | Column) -> Column:
    """Aggregate: the sum of money amounts as a double; NULL without any amount."""
    parts = money_parts(amount)
    exact, beyond = parts["exact"].cast("double"), parts["beyond"]
    return F.coalesce(exact + beyond, exact, beyond)


# Money that is added and later taken back.  Sums are exact; NaN and infinite amounts
# are counted, as no subtraction would remove them, and finite amounts too
# large for the decimal are summed as doubles.
MONEY_BALANCE = ("priced", "exact", "large", "nan", "above", "below")


def money_balance(amount: str | Column) -> dict[str, Column]:
    """Aggregates of money amounts, named as in ``MONEY_BALANCE``, that can be added and subtracted."""
    value = _col(amount).cast("double")
    exact = value.try_cast(MONEY)
    finite = ~F.isnan(value) & (F.abs(value) < float("inf"))
    return {
        "priced": F.count(value),
        "exact": F.coalesce(F.sum(exact), F.lit(0).cast(MONEY)),
        "large": F.coalesce(F.sum(F.when(exact.isNull() & finite, value)), F.lit(0.0)),
        "nan": F.count_if(F.isnan(value)),
        "above": F.count_if(value == float("inf")),
        "below": F.count_if(value == float("-inf")),
    }


def balance_total(balance: dict[str, Column]) -> Column:
    """The double a balance stands for; NULL when it holds no amount."""
    b = balance
    return (F.when(b["priced"] == 0, F.lit(None).cast("double"))
            .when((b["nan"] > 0) | ((b["above"] > 0) & (b["below"] > 0)), float("nan"))
            .when(b["above"] > 0, float("inf")).when(b["below"] > 0, float("-inf"))
            .otherwise(b["exact"].cast("double") + b["large"]))
