-- uses: current_reports
WITH spine AS (
    SELECT
        product_id,
        unnest((SELECT generate_series(min(date), max(date), INTERVAL 1 DAY) FROM observations))
            ::DATE AS date
    FROM products
)
SELECT
    product_id, date, count(warehouse_id) AS n_warehouses,
    sum(demand)::BIGINT AS demand, sum(inventory_level)::BIGINT AS inventory_level
FROM spine LEFT JOIN current_reports USING (product_id, date)
GROUP BY product_id, date
