-- uses: unique_observations
SELECT
    product_id, count(*) AS n, avg(demand) AS avg_daily_demand,
    stddev_samp(demand) AS std_daily_demand,
    CASE WHEN if(unit_cost::TEXT LIKE '%nan', NULL, unit_cost) > 0 AND avg_daily_demand >= 0
        THEN sqrt(2 * 365 * avg_daily_demand * 50 / (0.25 * unit_cost)) END AS eoq,
    CASE WHEN lead_time_days >= 0
        THEN 1.645 * std_daily_demand * sqrt(lead_time_days) END AS opt_safety_stock,
    avg_daily_demand * lead_time_days + opt_safety_stock AS opt_reorder_point
FROM unique_observations JOIN products USING (product_id)
WHERE demand IS NOT NULL
GROUP BY product_id, unit_cost, lead_time_days
