WITH checked AS (
    SELECT
        *,
        product_id NOT IN (SELECT product_id FROM products) AS no_product,
        supplier_id IS NULL OR supplier_id NOT IN (SELECT supplier_id FROM suppliers)
            AS no_supplier,
        [demand, inventory_level, units_ordered, lead_time_actual, defect_rate, shipping_cost]
            AS measures
    FROM observations
)
SELECT
    warehouse_id,
    count(*) AS n_rows,
    count(*) - count(DISTINCT obs_id) AS n_repeats,
    count(DISTINCT obs_id) - count(DISTINCT (product_id, date)) AS n_restated,
    count(DISTINCT obs_id) FILTER (no_product) AS n_unknown_product,
    count(DISTINCT obs_id) FILTER (no_supplier) AS n_unknown_supplier,
    count(DISTINCT obs_id) FILTER (no_product OR no_supplier) AS n_rejected,
    count(DISTINCT obs_id)
        FILTER (list_bool_or([x IS NULL OR x::TEXT LIKE '%nan' FOR x IN measures])) AS n_incomplete,
    count(DISTINCT obs_id) FILTER (list_min(measures) < 0) AS n_negative,
    max(timezone('UTC', received_at)::DATE - date)::INT AS max_delay_days
FROM checked
GROUP BY warehouse_id
