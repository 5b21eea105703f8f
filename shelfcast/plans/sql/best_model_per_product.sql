-- uses: plan_pairs
WITH common AS (
    SELECT *, count(DISTINCT model) OVER (PARTITION BY product_id) AS n_models
    FROM plan_pairs WHERE split = 'test' AND planned IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY product_id, week) = n_models
),
candidates AS MATERIALIZED (
    SELECT
        product_id, model, n_models, count(*) AS n_weeks,
        sqrt(avg((actual - planned) ** 2)) AS rmse
    FROM common GROUP BY ALL
),
tied AS (SELECT * FROM candidates QUALIFY rmse <= min(rmse) OVER (PARTITION BY product_id) + 1e-9)
SELECT
    product_id, n_models::INT AS n_models, n_weeks::INT AS n_weeks, model AS best_model,
    rmse AS best_rmse,
    (SELECT min(rmse) FROM candidates WHERE product_id = tied.product_id AND model <> tied.model)
        AS runner_up_rmse
FROM tied
QUALIFY model = min(model) OVER (PARTITION BY product_id)
