-- uses: build_fact_table
WITH labelled AS (
    SELECT
        unnest(['total', 'category', 'warehouse', 'product']) AS level,
        unnest(['all', category, warehouse_id, product_id]) AS series,
        date - dayofweek(date)::INT AS week, date, demand
    FROM build_fact_table
),
weeks AS (
    SELECT
        level, series, unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week
    FROM labelled WHERE series IS NOT NULL GROUP BY level, series
)
SELECT
    level, series, week,
    (row_number() OVER (PARTITION BY level, series ORDER BY week))::INT AS week_no,
    count(DISTINCT date)::INT AS n_dates,
    coalesce(sum(demand), 0)::BIGINT AS total_demand,
    if(week_no <= 4 * count(*) OVER (PARTITION BY level, series) // 5, 'train', 'test') AS split
FROM weeks LEFT JOIN labelled USING (level, series, week)
GROUP BY level, series, week
