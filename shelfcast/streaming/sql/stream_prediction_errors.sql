-- uses: unique_observations
SELECT model, date, count(*) AS n, avg(e) AS me, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse
FROM (
    SELECT model, date, demand - greatest(prediction, 0) AS e
    FROM (SELECT DISTINCT * FROM outside_predictions) JOIN unique_observations USING (obs_id)
    WHERE prediction::TEXT NOT LIKE '%nan' AND demand IS NOT NULL
)
GROUP BY ALL
