-- uses: clean_facts
SELECT
    product_id,
    any_value(category ORDER BY date, obs_id) AS category,
    any_value(unit_cost ORDER BY date, obs_id) AS unit_cost,
    any_value(lead_time_days ORDER BY date, obs_id) AS lead_time_days,
    any_value(reorder_point ORDER BY date, obs_id) AS reorder_point_orig,
    any_value(safety_stock ORDER BY date, obs_id) AS safety_stock_orig,
    coalesce(sum(demand), 0) AS total_demand,
    avg(demand) AS avg_daily_demand,
    stddev_samp(demand) AS std_daily_demand,
    coalesce(sum(units_sold), 0) AS total_units_sold,
    coalesce(sum(revenue), 0) AS total_revenue,
    coalesce(sum(stockout_cost), 0) AS total_stockout_cost,
    coalesce(sum(holding_cost), 0) AS total_holding_cost,
    avg(inventory_level) AS avg_inventory,
    coalesce(sum(stockout), 0) AS stockout_days,
    count(*) AS total_days,
    avg(reliability_score) AS avg_reliability,
    coalesce(sum(late_delivery), 0) AS late_deliveries
FROM clean_facts
GROUP BY product_id
