"""Exact decimal money arithmetic over raw text columns.

Billing exports carry money as text. A value counts only when it is a plain
signed numeral: an optional minus, digits, and optionally a point followed by
digits. Anything else (``n/a``, ``1,250.00``, ``NaN``, ``12.5.0``, the empty
string) is treated as missing. A numeral too large for the reports is an error,
never a missing value. Every expression stays inside Spark's decimal
arithmetic, so sums are exact and independent of partitioning.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(23, 6)
"""Type of one parsed money value: the widest that can be summed and grossed up without losing digits."""

REPORT_MONEY = DecimalType(31, 7)
"""Type of every measure in a report: room for sums and one gross-up digit."""

STEPS_PER_UNIT = DecimalType(13, 9)
"""Type of a VAT factor divided by a rounding step, up to a VAT of some 2,000,000 percent."""

MANY_STEPS_PER_UNIT = DecimalType(20, 9)
"""The same for a larger VAT, which leaves room for a smaller discount (``MODEST_MONEY``)."""

MODEST_MONEY = DecimalType(17, 6)

NUMERAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_numeral(c: Column | str) -> Column:
    """True when the text is a plain signed numeral, NULL when it is NULL."""
    return _col(c).rlike(NUMERAL_PATTERN)


def money(c: Column | str) -> Column:
    """Parse money text as ``MONEY``; NULL unless a plain numeral.

    A numeral of more than 17 whole digits stops the job.
    """
    c = _col(c)
    too_large = F.raise_error(F.concat(F.lit("amount of more than 17 whole digits: "), c))
    return F.when(is_numeral(c), F.coalesce(c.try_cast(MONEY), too_large))


def money_or_zero(c: Column | str) -> Column:
    """Like :func:`money`, counting a missing value as 0."""
    return F.coalesce(money(c), F.lit(Decimal("0")).cast(MONEY))


def charge_total(*cols: Column | str) -> Column:
    """Sum of several money columns, each missing value counting as 0."""
    total = money_or_zero(cols[0])
    for c in cols[1:]:
        total = total + money_or_zero(c)
    return total


def gross_up(c: Column, factor: Decimal = Decimal("1.1")) -> Column:
    """Multiply by an exact decimal factor (never a float)."""
    return c * F.lit(factor)


def round_to_step(c: Column, step: int) -> Column:
    """Round to a multiple of ``step``, halves away from zero (33 -> 34 at 2)."""
    if step == 1:
        return F.round(c, 0)
    return F.round(c * F.lit(Decimal(1) / Decimal(step)), 0) * F.lit(step)


def effective_discount(
    taxed: Column | str,
    untaxed: Column | str,
    vat_percent: Column | str,
    step: int = 2,
) -> Column:
    """Discount of a sale line.

    The recorded taxed discount wins whenever it parses, a recorded 0
    included. Otherwise the untaxed discount is grossed up by the line's VAT
    percentage and rounded to a multiple of ``step``. A product of more digits
    than a decimal has stops the job.
    """
    untaxed = money_or_zero(untaxed)
    # How many steps one unit of the untaxed discount makes. In a narrow type the
    # product keeps all its digits, so nothing is rounded before the real rounding.
    steps = F.lit(Decimal(1) / step) + money_or_zero(vat_percent) * F.lit(Decimal("0.01") / step)
    usual = F.round(untaxed * steps.try_cast(STEPS_PER_UNIT), 0)
    large_vat = F.round(untaxed.try_cast(MODEST_MONEY) * steps.try_cast(MANY_STEPS_PER_UNIT), 0)
    too_large = F.raise_error(F.lit("discount and VAT percentage too large to multiply"))
    return F.coalesce(money(taxed), F.coalesce(usual, large_vat, too_large) * F.lit(step))


def net_sale_amount(amount: Column | str, discount: Column, vat: Column | str) -> Column:
    """``amount - discount - vat``, missing amounts counting as 0."""
    return money_or_zero(amount) - discount - money_or_zero(vat)


def report_money(c: Column) -> Column:
    """Cast a measure to the report type ``decimal(31,7)``."""
    return c.cast(REPORT_MONEY)
