-- uses: optimization_report
SELECT product_id, fill_rate_pct, stockout_rate_pct, on_time_delivery_pct, inventory_turnover
FROM optimization_report
