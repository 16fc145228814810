SELECT
    feed,
    file_name,
    count(*) FILTER (loads) AS loaded_rows,
    count(*) FILTER (NOT loads AND line_no != 1 AND line_text != '') AS rejected_rows,
    count(*) FILTER (line_no != 1 AND line_text = '') AS empty_lines,
    sum(if(loads, len(fields) - list_count(fields), 0))::BIGINT AS null_fields
FROM ${split_lines}
GROUP BY ALL
