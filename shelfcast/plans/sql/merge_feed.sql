-- uses: current_reports, load_csv_feed
SELECT
    product_id, warehouse_id, date, supplier_id, region, demand, inventory_level, units_ordered,
    lead_time_actual, defect_rate, shipping_cost, if(line_id IS NULL, 'stored', 'feed') AS origin
FROM (SELECT * FROM current_reports UNION ALL BY NAME SELECT * FROM load_csv_feed WHERE is_valid)
QUALIFY row_number() OVER (
    PARTITION BY product_id, warehouse_id, date ORDER BY line_id DESC NULLS LAST
) = 1
