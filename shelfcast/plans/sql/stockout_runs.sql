-- uses: current_reports
WITH days AS (
    SELECT *, lag(date) OVER place IS DISTINCT FROM date - 1 AS starts_run
    FROM current_reports WHERE demand > inventory_level
    WINDOW place AS (PARTITION BY product_id, warehouse_id ORDER BY date)
),
numbered AS (
    SELECT *, count_if(starts_run) OVER (PARTITION BY product_id, warehouse_id ORDER BY date) AS run
    FROM days
)
SELECT
    product_id, warehouse_id, min(date) AS start_date, max(date) AS end_date,
    count(*)::INT AS n_days,
    sum(demand - inventory_level)::BIGINT AS lost_units,
    lost_units * if(unit_cost::TEXT LIKE '%nan', NULL, unit_cost) * 1.5 AS stockout_cost
FROM numbered LEFT JOIN products USING (product_id)
GROUP BY product_id, warehouse_id, run, unit_cost
