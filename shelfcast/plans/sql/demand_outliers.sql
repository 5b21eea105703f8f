-- uses: unique_observations
WITH spread AS (
    SELECT product_id, avg(demand) AS mean, stddev_samp(demand) AS deviation
    FROM unique_observations GROUP BY product_id
)
SELECT
    obs_id, product_id, date, demand,
    mean - 3 * deviation AS lower_bound,
    mean + 3 * deviation AS upper_bound,
    if(demand < mean, lower_bound, upper_bound) AS clipped_demand,
    (demand - mean) / deviation AS z_score
FROM unique_observations JOIN spread USING (product_id)
WHERE abs(demand - mean) > 3 * deviation
