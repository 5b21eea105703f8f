-- uses: unique_observations
SELECT
    product_id, obs_id, date, demand,
    avg(demand) OVER (history ROWS 6 PRECEDING) AS demand_rolling_mean_7d,
    coalesce(stddev_samp(demand) OVER (history ROWS 6 PRECEDING), 0) AS demand_rolling_std_7d,
    avg(demand) OVER (history ROWS 13 PRECEDING) AS demand_rolling_mean_14d,
    coalesce(stddev_samp(demand) OVER (history ROWS 13 PRECEDING), 0) AS demand_rolling_std_14d,
    avg(demand) OVER (history ROWS 29 PRECEDING) AS demand_rolling_mean_30d,
    coalesce(stddev_samp(demand) OVER (history ROWS 29 PRECEDING), 0) AS demand_rolling_std_30d,
    lag(demand, 1, 0) OVER history AS demand_lag_1d,
    lag(demand, 7, 0) OVER history AS demand_lag_7d,
    lag(demand, 14, 0) OVER history AS demand_lag_14d
FROM unique_observations
WHERE demand IS NOT NULL
WINDOW history AS (PARTITION BY product_id ORDER BY date, obs_id)
QUALIFY lead(obs_id) OVER history IS NULL
