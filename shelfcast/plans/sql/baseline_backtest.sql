-- uses: weekly_series
WITH origins AS (
    SELECT
        level, series, week_no AS t, unnest([1, 4, 13, 26]) AS horizon, y
    FROM weekly_series
    JOIN (
        SELECT level, series, list(total_demand ORDER BY week) AS y FROM weekly_series GROUP BY ALL
    ) USING (level, series)
),
errors AS (
    SELECT
        level, series, horizon,
        unnest(['naive', 'mean', 'seasonal_naive']) AS method,
        y[t + horizon] - unnest([
            y[t], list_avg(y[:t]), if(t + horizon > 52, y[t + horizon - 52], NULL)
        ]) AS e
    FROM origins
)
SELECT
    level, series, method, horizon, count(*)::INT AS n_origins,
    avg(e) AS me, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse
FROM errors
WHERE e IS NOT NULL
GROUP BY ALL
