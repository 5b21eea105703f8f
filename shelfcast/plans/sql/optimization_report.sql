-- uses: product_rollup
WITH rounded AS (
    SELECT * REPLACE (round_even(total_revenue * 100, 0) / 100 AS total_revenue) FROM product_rollup
)
SELECT
    *,
    365 * avg_daily_demand AS annual_demand,
    0.25 * unit_cost AS holding_cost_pu,
    CASE WHEN holding_cost_pu > 0 AND annual_demand >= 0
        THEN sqrt(2 * annual_demand * 50 / holding_cost_pu) END AS eoq,
    CASE WHEN lead_time_days >= 0
        THEN 1.645 * std_daily_demand * sqrt(lead_time_days) END AS opt_safety_stock,
    avg_daily_demand * lead_time_days + opt_safety_stock AS opt_reorder_point,
    round_even(total_units_sold / nullif(total_demand, 0) * 100 * 100, 0) / 100 AS fill_rate_pct,
    round_even(stockout_days / total_days * 100 * 100, 0) / 100 AS stockout_rate_pct,
    round_even(total_units_sold / if(avg_inventory = 0, 1, avg_inventory) * 100, 0) / 100
        AS inventory_turnover,
    round_even((1 - late_deliveries / total_days) * 100 * 100, 0) / 100 AS on_time_delivery_pct,
    round_even((total_holding_cost + total_stockout_cost) * 100, 0) / 100 AS total_supply_cost,
    round_even((total_revenue - total_supply_cost) / nullif(total_revenue, 0) * 100 * 100, 0) / 100
        AS gross_margin_pct
FROM rounded
