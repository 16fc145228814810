"""Deterministic sums that do not depend on row order.

A distributed sum of doubles varies in its last digits between runs, and totals are included in checksums.
Money is therefore summed as integer cents, and byte counts as integers.

An extreme outlier must not abort a certification run. Large values are summed separately as high-precision decimals.
A value too large even for those makes the sum NaN, which fails every comparison.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

_LIMB_BITS = 21
_HUGE, _TOO_HUGE = "1e15", "1e25"


def to_cents(amount: str) -> Column:
    """Convert a monetary amount below 1e26 to integer cents, as a decimal with enough headroom for summing."""
    large_cents = expr(f"CAST({amount} AS DECIMAL(26, 0)) * 100")
    regular_cents = expr(f"CAST(rint(({amount}) * 100) AS BIGINT)")
    return (
        when(expr(f"abs({amount}) >= {_HUGE}"), large_cents)
        .otherwise(regular_cents)
        .cast("decimal(28, 0)")
    )


def from_cents(cents: Column | str) -> Column:
    """Convert integer cents to the nearest double amount."""
    return (expr(cents) if isinstance(cents, str) else cents) / 100.0


def money_difference(amount: str, deduction: str) -> Column:
    """Subtract ``deduction`` from ``amount`` to the cent. Doubles hold integer cents exactly and avoid overflow."""
    return from_cents(f"rint(({amount}) * 100) - rint(({deduction}) * 100)")


def sum_money(amount: str) -> Column:
    """Sum monetary amounts exactly to the cent. Return null if all amounts are null."""
    return from_cents(
        sum_whole(f"rint({_zero_if_large(amount)} * 100)").cast("double")
    ) + _sum_large_values(amount)


def sum_whole(number: str) -> Column:
    """Sum 64-bit integers exactly as a decimal, even if the total overflows 64 bits.

    Each value is split into three limbs that are summed separately. This supports four trillion rows per group
    and avoids slow per-row decimal arithmetic.
    """
    base = 1 << _LIMB_BITS
    value = f"CAST({number} AS BIGINT)"
    high = f"CAST(sum(shiftright({value}, {2 * _LIMB_BITS})) AS DECIMAL(38, 0))"
    middle = f"sum(shiftright({value}, {_LIMB_BITS}) & {base - 1})"
    low = f"sum({value} & {base - 1})"
    return expr(f"({high} * {base} + {middle}) * {base} + {low}")


def sum_decimals(number: str, places: int) -> Column:
    """Sum doubles after rounding each to ``places`` decimal places, and return a double."""
    return expr(
        f"double(try_sum(CAST({_zero_if_large(number)} AS DECIMAL(38, {places}))))"
    ) + _sum_large_values(number)


def _zero_if_large(number: str) -> str:
    return f"if(abs({number}) >= {_HUGE}, 0, {number})"


def _sum_large_values(number: str) -> Column:
    large_sql = f"if(abs({number}) >= {_HUGE} AND abs({number}) < {_TOO_HUGE}, CAST({number} AS DECIMAL(28, 0)), NULL)"
    return expr(
        f"if(any(abs({number}) >= {_TOO_HUGE}), double('NaN'), coalesce(double(sum({large_sql})), 0))"
    )
