-- uses: current_reports
WITH spans AS (
    SELECT product_id, lead_time_days, reorder_point, (sum(demand) OVER span)::BIGINT AS span_demand
    FROM current_reports JOIN products USING (product_id)
    WHERE lead_time_days >= 1
    WINDOW span AS (
        PARTITION BY product_id, warehouse_id ORDER BY date - DATE '1970-01-01'
        RANGE BETWEEN CURRENT ROW AND lead_time_days - 1 FOLLOWING
    )
    QUALIFY count(demand) OVER span = lead_time_days
)
SELECT
    product_id, lead_time_days, count(*) AS n_spans, avg(span_demand) AS avg_demand,
    quantile_cont(span_demand::DOUBLE, 0.95) AS p95_demand, max(span_demand) AS max_demand,
    avg((span_demand <= reorder_point)::INT) AS covered_share
FROM spans
GROUP BY ALL
