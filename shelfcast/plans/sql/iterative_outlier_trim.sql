-- uses: unique_observations
WITH RECURSIVE trimming AS (
    SELECT product_id, 0 AS rounds, list(demand) AS kept, count(*) AS n_values
    FROM unique_observations WHERE demand IS NOT NULL GROUP BY product_id
    UNION ALL
    SELECT
        product_id, rounds + 1, [x FOR x IN kept IF abs(x - mean) <= reach] AS remaining, n_values
    FROM (
        SELECT *, list_avg(kept) AS mean, 3 * list_stddev_samp(kept) + 1e-9 AS reach FROM trimming
    )
    WHERE reach IS NOT NULL AND len(remaining) < len(kept)
)
SELECT
    product_id, rounds, len(kept) AS n_kept, n_values - len(kept) AS n_removed,
    list_avg(kept) AS mean_demand, list_stddev_samp(kept) AS std_demand,
    list_min(kept) AS min_kept, list_max(kept) AS max_kept
FROM trimming
QUALIFY rounds = max(rounds) OVER (PARTITION BY product_id)
