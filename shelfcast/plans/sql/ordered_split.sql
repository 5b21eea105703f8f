-- uses: unique_observations
SELECT
    product_id, date, obs_id,
    row_number() OVER (ORDER BY product_id, date, obs_id) - 1 AS position,
    if(position >= count(*) OVER () - ceil(count(*) OVER () / 5), 'test', 'train') AS split
FROM unique_observations
