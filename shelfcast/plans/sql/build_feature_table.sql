-- uses: clean_facts
SELECT
    obs_id, product_id, date, demand,
    avg(demand) OVER (history ROWS 6 PRECEDING) AS demand_rolling_mean_7d,
    coalesce(stddev_samp(demand) OVER (history ROWS 6 PRECEDING), 0) AS demand_rolling_std_7d,
    avg(demand) OVER (history ROWS 13 PRECEDING) AS demand_rolling_mean_14d,
    coalesce(stddev_samp(demand) OVER (history ROWS 13 PRECEDING), 0) AS demand_rolling_std_14d,
    avg(demand) OVER (history ROWS 29 PRECEDING) AS demand_rolling_mean_30d,
    coalesce(stddev_samp(demand) OVER (history ROWS 29 PRECEDING), 0) AS demand_rolling_std_30d,
    lag(demand, 1, 0) OVER history AS demand_lag_1d,
    lag(demand, 7, 0) OVER history AS demand_lag_7d,
    lag(demand, 14, 0) OVER history AS demand_lag_14d,
    sin(2 * pi() * month / 12) AS month_sin,
    cos(2 * pi() * month / 12) AS month_cos,
    sin(2 * pi() * day_of_week / 7) AS dow_sin,
    cos(2 * pi() * day_of_week / 7) AS dow_cos,
    inventory_level / nullif(reorder_point + 1, 0) AS inventory_ratio,
    units_sold / nullif(demand + 1e-9, 0) AS fill_rate,
    (dense_rank() OVER (ORDER BY product_id) - 1)::INT AS product_id_enc,
    (dense_rank() OVER (ORDER BY supplier_id) - 1)::INT AS supplier_id_enc,
    (dense_rank() OVER (ORDER BY warehouse_id) - 1)::INT AS warehouse_id_enc,
    (dense_rank() OVER (ORDER BY coalesce(region, 'nan')) - 1)::INT AS region_enc,
    (dense_rank() OVER (ORDER BY coalesce(category, 'nan')) - 1)::INT AS category_enc
FROM clean_facts
WINDOW history AS (PARTITION BY product_id ORDER BY date, obs_id)
