-- uses: unique_observations
SELECT
    obs_id, date, product_id,
    row_number() OVER (ORDER BY date, product_id, obs_id) - 1 AS position,
    if(position >= count(*) OVER () - ceil(count(*) OVER () / 5), 'test', 'train') AS split
FROM unique_observations
