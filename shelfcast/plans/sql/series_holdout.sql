-- uses: weekly_series
SELECT
    level, series, count(*)::INT AS n_weeks, (count(*) FILTER (split = 'train'))::INT AS n_train,
    min(week) FILTER (split = 'test') AS first_test_week
FROM weekly_series
GROUP BY ALL
