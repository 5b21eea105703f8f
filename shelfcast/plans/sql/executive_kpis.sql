-- uses: optimization_report
SELECT
    count(*) AS total_products,
    coalesce(sum(total_revenue), 0) AS total_revenue,
    coalesce(sum(total_supply_cost), 0) AS total_supply_cost,
    avg(fill_rate_pct) AS avg_fill_rate_pct,
    avg(stockout_rate_pct) AS avg_stockout_rate_pct,
    avg(inventory_turnover) AS avg_inventory_turnover,
    avg(on_time_delivery_pct) AS avg_on_time_delivery_pct,
    avg(gross_margin_pct) AS avg_gross_margin_pct
FROM optimization_report
