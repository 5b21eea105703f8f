-- uses: latest_stock, optimization_report
SELECT
    product_id, warehouse_id, date AS as_of, inventory_level, opt_reorder_point,
    opt_reorder_point - inventory_level AS shortfall,
    eoq AS order_quantity,
    CASE WHEN avg_daily_demand > 0 THEN inventory_level / avg_daily_demand END AS days_of_cover
FROM latest_stock JOIN optimization_report USING (product_id)
WHERE inventory_level <= opt_reorder_point + 1e-6
