"""Number display: percentages, report cells and chart labels.

All rounding is half up on exact decimals (``F.round``), applied before
``format_number`` so the text shows the rounded value with thousands separators.
Decimals have no negative zero, so a value that rounds to zero never shows a minus.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,6)"


def percent(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` in percent, as ``decimal(38,2)``.

    Rounded half up to hundredths of a percent, exactly.  Spark's decimal division
    keeps only six decimals once operands are wide, and rounding that rounded value
    again can turn 61.664999… % into 61.67 %.  So the number of half-hundredths is
    found by exact integral division (subtracting the remainder first), then halved
    with the half rounded up.  NULL when either side is NULL or the divisor is zero.
    """
    num = numerator.cast(WIDE)
    den = denominator.cast(WIDE)
    scaled = (F.abs(num) * 20000).cast(WIDE)
    divisor = F.abs(den)
    halves = F.try_divide((scaled - F.try_mod(scaled, divisor)).cast(WIDE), divisor)
    cents = F.floor(F.try_divide(halves + 1, F.lit(2)))
    signed = F.when((num < 0) != (den < 0), -cents).otherwise(cents)
    value = F.try_divide(signed.cast("decimal(38,0)"), F.lit(Decimal(100)))
    return F.when(den != 0, value.cast("decimal(38,2)"))


def pct(numerator: Column, denominator: Column) -> Column:
    """``percent`` as a text such as ``'-20.00 %'``."""
    return F.concat(F.format_number(percent(numerator, denominator), 2), F.lit(" %"))


def display_number_sql(expr: str) -> str:
    """SQL text of a report cell: NULL shows as ``0``, a whole value as ``1,234``, any
    other value rounded half up to two decimals as ``1,234.50``."""
    x = f"CAST({expr} AS DECIMAL(38,6))"
    return (f"CASE WHEN {x} IS NULL THEN '0' WHEN {x} = floor({x}) THEN format_number({x}, 0) "
            f"ELSE format_number(round({x}, 2), 2) END")


def display_number(name: str) -> Column:
    """The report cell text of the numeric column ``name`` (see ``display_number_sql``)."""
    return F.expr(display_number_sql(f"`{name}`"))


def millions(balance: Column) -> Column:
    """A balance in millions, exact: scale 2 divided by 10^6 needs scale 8."""
    return F.try_divide(balance.cast("decimal(38,8)"), F.lit(Decimal(1000000))).cast("decimal(38,8)")


def millions_label(balance_m: Column) -> Column:
    """``1,234.5M``: one decimal, half up, with separators; NULL stays NULL."""
    return F.concat(F.format_number(F.round(balance_m, 1), 1), F.lit("M"))
