-- The diagnosis rules, applied to a relation "pairs" that the including statement defines.
SELECT
    *,
    semantic_value / nullif(reference_value, 0) AS inflation,
    CASE
        WHEN (isfinite(semantic_value) AND isfinite(reference_value) AND reference_value != 0) IS NOT TRUE
            THEN 'unclassified'
        WHEN isfinite(refund_total)
            AND abs(semantic_value - reference_value - refund_total) <= greatest(1e-6, 1e-4 * abs(refund_total))
            THEN 'refunds_not_subtracted'
        WHEN round(inflation) >= 2 AND abs(inflation - round(inflation)) <= 2e-2 THEN 'wrong_grain_or_missing_distinct'
        ELSE 'unclassified'
    END AS cause,
    CASE cause WHEN 'refunds_not_subtracted' THEN 'high' WHEN 'unclassified' THEN 'low' ELSE 'medium' END AS confidence
FROM pairs
