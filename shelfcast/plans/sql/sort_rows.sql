SELECT
    supplier_id, date, obs_id,
    row_number() OVER (ORDER BY supplier_id NULLS LAST, date, obs_id) - 1 AS position
FROM observations
