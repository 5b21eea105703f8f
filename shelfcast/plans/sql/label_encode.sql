-- uses: build_fact_table
WITH labels AS (
    SELECT DISTINCT
        unnest(['product_id', 'supplier_id', 'warehouse_id', 'region', 'category']) AS "column",
        coalesce(unnest([product_id, supplier_id, warehouse_id, region, category]), 'nan') AS label
    FROM build_fact_table
)
SELECT *, rank() OVER (PARTITION BY "column" ORDER BY label) - 1 AS code FROM labels
