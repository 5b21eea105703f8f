-- uses: unique_observations
WITH measures AS (
    SELECT * EXCLUDE (supplier_id, warehouse_id, region, received_at) FROM unique_observations
),
filled AS (
    SELECT
        obs_id, product_id, date,
        last_value(COLUMNS(* EXCLUDE (obs_id, product_id, date)) IGNORE NULLS)
            OVER (PARTITION BY product_id ORDER BY date, obs_id) AS '\0',
        list_count([*COLUMNS(* EXCLUDE (obs_id, product_id, date))]) AS n_before
    FROM measures
)
SELECT
    * EXCLUDE (n_before),
    (list_count([*COLUMNS(* EXCLUDE (obs_id, product_id, date, n_before))]) - n_before)::INT
        AS n_filled
FROM filled
