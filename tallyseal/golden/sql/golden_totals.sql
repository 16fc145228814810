SELECT
    metric,
    sum(reference_value::VARCHAR::DECIMAL(38, 18))::VARCHAR::DOUBLE AS reference_value,
    count(reference_value) AS period_count
FROM ${golden_values}
GROUP BY metric
