-- uses: unique_observations
WITH measures AS (
    SELECT obs_id, demand, inventory_level, lead_time_actual, defect_rate, shipping_cost
    FROM unique_observations
),
filled AS (
    SELECT
        obs_id,
        coalesce(COLUMNS(* EXCLUDE (obs_id)), median(COLUMNS(* EXCLUDE (obs_id))::DOUBLE) OVER ())
            AS '\0',
        list_count([*COLUMNS(* EXCLUDE (obs_id))]) AS n_before
    FROM measures
)
SELECT
    * EXCLUDE (n_before),
    (list_count([*COLUMNS(* EXCLUDE (obs_id, n_before))]) - n_before)::INT AS n_imputed
FROM filled
