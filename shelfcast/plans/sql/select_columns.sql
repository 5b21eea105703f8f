-- uses: build_fact_table
SELECT * EXCLUDE (date, product_id, supplier_id, warehouse_id, region, category)
FROM build_fact_table
