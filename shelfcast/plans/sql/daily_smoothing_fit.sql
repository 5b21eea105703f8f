-- uses: current_reports
WITH histories AS (
    SELECT
        product_id, warehouse_id, count(*) AS n, max(date) AS last_date,
        list({level: demand::DOUBLE, squares: 0::DOUBLE} ORDER BY date) AS days,
        unnest(range(1, 10)) / 10 AS alpha
    FROM current_reports WHERE demand IS NOT NULL
    GROUP BY product_id, warehouse_id HAVING n >= 2
),
fits AS (
    SELECT *, list_reduce(days, lambda state, day: {
        level: state.level + alpha * (day.level - state.level),
        squares: state.squares + (day.level - state.level) ** 2
    }) AS fit
    FROM histories
),
tied AS (
    SELECT * FROM fits
    QUALIFY
        fit.squares <= (1 + 1e-9) * min(fit.squares) OVER (PARTITION BY product_id, warehouse_id)
)
SELECT
    product_id, warehouse_id, n, last_date, alpha,
    sqrt(fit.squares / (n - 1)) AS rmse, fit.level AS forecast
FROM tied
QUALIFY alpha = min(alpha) OVER (PARTITION BY product_id, warehouse_id)
