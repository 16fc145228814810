SELECT
    file_id,
    gate_no::INT AS gate_no,
    bundle_id,
    metric,
    owner,
    as_of,
    semantic_value,
    reference_value,
    variance_pct,
    gates[gate_no].name AS gate_name,
    gates[gate_no].status AS gate_status,
    gates[gate_no].detail AS gate_detail
FROM (SELECT *, generate_subscripts(gates, 1) AS gate_no FROM ${stored_certificates})
