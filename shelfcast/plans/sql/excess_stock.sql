-- uses: latest_stock, optimization_report
SELECT
    product_id, warehouse_id, date AS as_of, inventory_level,
    opt_reorder_point + eoq AS max_stock,
    inventory_level - max_stock AS excess_units,
    excess_units * unit_cost AS excess_value,
    0.25 * excess_value AS annual_holding_cost,
    excess_units / nullif(avg_daily_demand, 0) AS days_to_clear
FROM latest_stock JOIN optimization_report USING (product_id)
WHERE excess_units > 1e-6
