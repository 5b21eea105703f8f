-- uses: weekly_series
WITH centred AS (
    SELECT level, series, week_no, total_demand - avg(total_demand) OVER whole AS c,
        var_pop(total_demand) OVER whole * count(*) OVER whole AS squares
    FROM weekly_series WINDOW whole AS (PARTITION BY level, series)
),
shifted AS (
    SELECT level, series, c, unnest(range(1, 53)) AS lag, week_no + lag AS week_no FROM centred
)
SELECT
    level, series, lag::INT AS lag, count(*)::INT AS n_pairs,
    sum(centred.c * shifted.c) / nullif(any_value(squares), 0) AS acf
FROM centred JOIN shifted USING (level, series, week_no)
GROUP BY ALL
