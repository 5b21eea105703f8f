-- uses: feature_matrix
WITH matrix AS (SELECT * EXCLUDE (product_id, date) FROM feature_matrix)
SELECT
    obs_id, position, split, demand,
    (
        COLUMNS(* EXCLUDE (obs_id, position, split, demand))
        - avg(COLUMNS(* EXCLUDE (obs_id, position, split, demand))) FILTER (split = 'train') OVER ()
    ) / coalesce(nullif(
        stddev_pop(COLUMNS(* EXCLUDE (obs_id, position, split, demand)))
            FILTER (split = 'train') OVER (),
        0
    ), 1) AS '\0'
FROM matrix
