-- uses: plan_pairs, weekly_series
WITH weeks AS (
    SELECT series AS product_id, week, split, total_demand AS y
    FROM weekly_series WHERE level = 'product'
),
naive AS (
    SELECT now.product_id, avg(abs(now.y - before.y)) AS naive_mae
    FROM weeks AS now JOIN weeks AS before
        ON now.product_id = before.product_id AND now.week = before.week + 364
    WHERE now.split = 'train' GROUP BY ALL
),
errors AS (
    SELECT
        product_id, model, split, week, actual, actual - planned AS e,
        e - avg(e) OVER (PARTITION BY product_id, model, split) AS c
    FROM plan_pairs WHERE planned IS NOT NULL
)
SELECT
    product_id, model, split, count(*) AS n,
    avg(e) AS me, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
    avg(100 * e / nullif(actual, 0)) AS mpe,
    avg(abs(100 * e / nullif(actual, 0))) AS mape,
    mae / nullif(any_value(naive_mae), 0) AS mase,
    CASE WHEN count(DISTINCT e) > 1 THEN coalesce(sum(c * previous_c), 0) / sum(c * c) END AS acf1,
    sqrt(sum((e / p) ** 2) / nullif(sum(((actual - p) / p) ** 2), 0)) AS theils_u
FROM errors
LEFT JOIN naive USING (product_id)
LEFT JOIN (SELECT product_id, model, split, week + 7 AS week, c AS previous_c FROM errors)
    USING (product_id, model, split, week)
LEFT JOIN (SELECT product_id, week + 7 AS week, y AS p FROM weeks WHERE split = 'test' AND y <> 0)
    USING (product_id, week)
GROUP BY product_id, model, split
