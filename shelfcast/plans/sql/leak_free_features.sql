-- uses: current_reports
SELECT
    product_id, warehouse_id, date, demand,
    avg(demand) OVER week AS mean_7d, stddev_samp(demand) OVER week AS std_7d,
    avg(demand) OVER fortnight AS mean_14d, stddev_samp(demand) OVER fortnight AS std_14d,
    avg(demand) OVER month AS mean_30d, stddev_samp(demand) OVER month AS std_30d,
    max(demand) OVER (place RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS lag_1d,
    max(demand) OVER (place RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING) AS lag_7d,
    max(demand) OVER (place RANGE BETWEEN 14 PRECEDING AND 14 PRECEDING) AS lag_14d
FROM current_reports
WINDOW
    place AS (PARTITION BY product_id, warehouse_id ORDER BY date - DATE '1970-01-01'),
    week AS (place RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING),
    fortnight AS (place RANGE BETWEEN 14 PRECEDING AND 1 PRECEDING),
    month AS (place RANGE BETWEEN 30 PRECEDING AND 1 PRECEDING)
