-- uses: unique_observations
SELECT * FROM unique_observations
QUALIFY row_number() OVER (
    PARTITION BY product_id, warehouse_id, date ORDER BY received_at DESC, obs_id DESC
) = 1
