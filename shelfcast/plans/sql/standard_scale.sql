-- uses: feature_matrix
SELECT feature, avg(value) AS mean, coalesce(nullif(stddev_pop(value), 0), 1) AS deviation
FROM (
    UNPIVOT feature_matrix ON COLUMNS(* EXCLUDE (obs_id, product_id, date, position, split, demand))
    INTO NAME feature VALUE value
)
WHERE split = 'train'
GROUP BY feature
