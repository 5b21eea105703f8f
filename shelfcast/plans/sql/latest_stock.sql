SELECT product_id, warehouse_id, obs_id, date, inventory_level
FROM observations
WHERE inventory_level IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id, warehouse_id ORDER BY date DESC, received_at DESC, obs_id DESC
) = 1
