-- uses: prediction_pairs
SELECT
    obs_id, model, (dense_rank() OVER (ORDER BY product_id, date, obs_id) - 1)::INT AS position,
    product_id, date, demand, prediction
FROM prediction_pairs
QUALIFY position < 300
