-- uses: optimization_report
SELECT
    product_id, service_level_pct,
    CASE WHEN lead_time_days >= 0 THEN z * std_daily_demand * sqrt(lead_time_days) END
        AS safety_stock,
    avg_daily_demand * lead_time_days + safety_stock AS reorder_point,
    safety_stock - safety_stock_orig AS safety_stock_change,
    reorder_point - reorder_point_orig AS reorder_point_change,
    safety_stock_change * holding_cost_pu AS annual_cost_change
FROM (
    SELECT *, unnest([90, 95, 99]) AS service_level_pct, unnest([1.282, 1.645, 2.326]) AS z
    FROM optimization_report
)
