-- uses: unique_observations
SELECT obs_id, model, product_id, date, demand, greatest(prediction, 0) AS prediction
FROM (
    SELECT * FROM outside_predictions
    QUALIFY row_number() OVER (PARTITION BY obs_id, model ORDER BY prediction_id DESC) = 1
)
JOIN unique_observations USING (obs_id)
WHERE prediction::TEXT NOT LIKE '%nan' AND demand IS NOT NULL
