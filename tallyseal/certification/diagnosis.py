"""Classify the likely cause of a variance between a governed and a golden total."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyseal.functions.exact import sum_money

# Tolerances for matching the variance to the refund total (absolute and relative), and the ratio to an integer.
_REFUND_ABS_TOLERANCE = 1e-6
_REFUND_REL_TOLERANCE = 1e-4
_MULTIPLE_TOLERANCE = 0.02

# Confidence level for each cause, based on how reliably its pattern identifies it.
_CONFIDENCE = {
    "refunds_not_subtracted": "high",
    "wrong_grain_or_missing_distinct": "medium",
    "unclassified": "low",
}

_CAUSE = f"""
    CASE
        WHEN NOT (abs(semantic_value) < double('inf') AND abs(reference_value) < double('inf')) OR reference_value = 0
            THEN 'unclassified'
        WHEN abs(refund_total) < double('inf') AND abs(semantic_value - reference_value - refund_total)
                <= greatest({_REFUND_ABS_TOLERANCE}D, {_REFUND_REL_TOLERANCE}D * abs(refund_total))
            THEN 'refunds_not_subtracted'
        WHEN rint(inflation) >= 2 AND abs(inflation - rint(inflation)) <= {_MULTIPLE_TOLERANCE}D
            THEN 'wrong_grain_or_missing_distinct'
        ELSE 'unclassified'
    END"""

_EXPLANATION = """
    concat(
        coalesce(metric, 'An unnamed metric'),
        ' totals ', coalesce(string(semantic_value), 'nothing'), ' as governed and ',
        coalesce(string(reference_value), 'nothing'), ' as golden. ',
        CASE
            WHEN cause = 'refunds_not_subtracted' THEN format_string(
                'The gap of %,.2f is the %,.2f that was refunded, so the measure adds up charges before refunds.',
                semantic_value - reference_value, refund_total)
            WHEN cause = 'wrong_grain_or_missing_distinct' THEN format_string(
                'That is %.0f times as much, as if rows were counted instead of entities or a join repeated them.',
                factor)
            WHEN semantic_value IS NULL OR reference_value IS NULL THEN 'Both totals are needed to find a cause.'
            WHEN semantic_value - reference_value = 0 THEN 'There is no gap to explain.'
            ELSE 'The gap fits no known pattern; comparing the two period by period may narrow it down.'
        END)"""


def diagnose_variance(totals: DataFrame) -> DataFrame:
    """Classify each row's variance from ``metric``, ``semantic_value``, ``reference_value`` and ``refund_total``.

    ``refund_total`` is optional. Adds ``inflation`` (governed / golden), ``cause``, ``confidence``, the integer
    ``factor`` of an inflated total, and an ``explanation``. Rows with a null or non-finite total, or a reference
    value of 0, are unclassified.
    """
    if "refund_total" not in totals.columns:
        totals = totals.selectExpr("*", "double(NULL) AS refund_total")
    confidence_cases = " ".join(
        f"WHEN '{cause}' THEN '{level}'" for cause, level in _CONFIDENCE.items()
    )
    return (
        totals.selectExpr(
            "*", "try_divide(semantic_value, reference_value) AS inflation"
        )
        .selectExpr("*", f"{_CAUSE} AS cause")
        .selectExpr(
            "*",
            f"CASE cause {confidence_cases} END AS confidence",
            "if(cause = 'wrong_grain_or_missing_distinct', rint(inflation), NULL) AS factor",
        )
        .selectExpr("*", f"{_EXPLANATION} AS explanation")
    )


def compute_refund_total(revenue: DataFrame) -> DataFrame:
    """Return the revenue fact's ``refund_total``, keyed by the ``metric`` it is subtracted from."""
    return revenue.agg(
        lit("net_mrr").alias("metric"), sum_money("refund_amount").alias("refund_total")
    )
