-- All columns but the free-text explanation.
WITH pairs AS (FROM ${definition_bug_proof} LEFT JOIN ${refund_total} USING (metric) WHERE phase = 'broken')
SELECT metric, semantic_value, reference_value, refund_total, cause, confidence FROM ${diagnosed_pairs}
