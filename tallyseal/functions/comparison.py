"""Expressions for reconciling two independently computed values."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def comparison_status(
    actual: str, expected: str, tolerance: float, exact_when: str = "false"
) -> Column:
    """Compare two values and return ``PASS`` or ``FAIL``, or ``SKIP`` if either is null.

    Rows matching ``exact_when`` require exact equality. Otherwise ``tolerance`` is relative to ``expected``,
    or absolute if ``expected`` is 0. NaN never passes, even though Spark's ``=`` treats NaN as equal
    to itself.
    """
    return expr(f"""
        CASE
            WHEN {actual} IS NULL OR {expected} IS NULL THEN 'SKIP'
            WHEN isnan({actual}) OR isnan({expected}) THEN 'FAIL'
            WHEN {exact_when} THEN if({actual} = {expected}, 'PASS', 'FAIL')
            WHEN abs({actual} - {expected}) / if({expected} = 0, 1, abs({expected})) <= {tolerance!r}D THEN 'PASS'
            ELSE 'FAIL'
        END""")


def variance_pct(actual: str, expected: str) -> Column:
    """Return the percentage difference relative to the signed ``expected``; null if that is 0 or either is null."""
    return expr(f"try_divide({actual} - {expected}, {expected}) * 100")


def variance_text(percent: str) -> Column:
    """Format a variance for display, e.g. ``+5.2500%``, or ``n/a`` if null. Negative zero gets a plus sign."""
    return expr(
        f"if({percent} IS NULL, 'n/a', format_string('%+.4f%%', if({percent} = 0, 0D, {percent})))"
    )
