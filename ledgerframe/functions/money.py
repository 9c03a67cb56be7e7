"""Exact decimal money expressions.

Amounts stay ``decimal`` end to end. Sums are cast to ``decimal(38,9)`` so their
type does not depend on the input precision, and rounding uses Spark's decimal
``round``, which rounds half away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerframe.functions.labels import DEBIT_NATURED
from ledgerframe.sources.schemas import CENTS, SUM_MONEY


def money(c: Column | str) -> Column:
    """Cast to the aggregated money type ``decimal(38,9)``."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast(SUM_MONEY)


def money_sum(c: Column | str) -> Column:
    """Sum of a money column, typed ``decimal(38,9)``."""
    return money(F.sum(c))


def zero() -> Column:
    return F.lit(0).cast(SUM_MONEY)


def signed_amount(root_type: Column | str = "root_type") -> Column:
    """Natural-sign amount: debit - credit on debit-natured roots, else credit - debit."""
    rt = F.col(root_type) if isinstance(root_type, str) else root_type
    return money(
        F.when(rt.isin(*DEBIT_NATURED), F.col("debit") - F.col("credit")).otherwise(
            F.col("credit") - F.col("debit")
        )
    )


def round_cents(c: Column) -> Column:
    """Round to 2 places, half away from zero, typed ``decimal(38,2)``."""
    return F.round(c, 2).cast(CENTS)


def convert(amount: Column, rate9: Column) -> Column:
    """``round(amount * rate, 2)`` in exact decimal arithmetic.

    ``rate9`` is a rate already rounded to 9 places. The whole product can need
    more than 38 digits. So what the rate's whole part gives is split into cents
    and a rest, and only the rest meets the 18 decimals of the other part.
    """
    amount, rate9 = amount.cast("decimal(27,9)"), rate9.cast("decimal(19,9)")
    fraction = (rate9 % F.lit(Decimal(1))).cast("decimal(9,9)")
    whole = amount * (rate9 - fraction).cast("decimal(10,0)")
    rest = (whole % F.lit(Decimal("0.01"))).cast("decimal(9,9)")
    return ((whole - rest).cast(CENTS) + round_cents(rest + amount * fraction)).cast(CENTS)


def blank(c: Column | str) -> Column:
    """True when a string is null or empty."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | (col == "")


def _operand(c: Column) -> Column:
    # decimal(37,9) operands keep sums and differences within 38 digits at scale 9;
    # on two decimal(38,9) operands Spark would drop fractional digits instead.
    return c.cast("decimal(37,9)")


def add(*cols: Column) -> Column:
    """Exact sum of money columns, typed ``decimal(38,9)``."""
    total = _operand(cols[0])
    for c in cols[1:]:
        total = _operand(total + _operand(c))
    return money(total)


def sub(a: Column, b: Column) -> Column:
    """Exact difference ``a - b`` of money columns, typed ``decimal(38,9)``."""
    return money(_operand(a) - _operand(b))
