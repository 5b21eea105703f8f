-- uses: unique_observations
WITH reports AS (
    SELECT
        *,
        date - dayofweek(date)::INT AS week,
        timezone('UTC', received_at) < week + 21 AS is_timely
    FROM unique_observations
)
SELECT
    warehouse_id, week,
    count(*) FILTER (is_timely) AS n_rows,
    coalesce(sum(demand) FILTER (is_timely), 0)::BIGINT AS total_demand,
    count(*) FILTER (is_timely AND demand > inventory_level) AS stockout_days,
    avg(inventory_level) FILTER (is_timely) AS avg_inventory,
    count(*) FILTER (NOT is_timely) AS n_too_late
FROM reports
GROUP BY ALL
