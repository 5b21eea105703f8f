-- uses: weekly_series
SELECT
    plans.* REPLACE (if(planned::TEXT LIKE '%nan', NULL, planned) AS planned),
    total_demand AS actual, split
FROM (
    SELECT * FROM weekly_plans
    QUALIFY plan_id = max(plan_id) OVER (PARTITION BY product_id, model, week)
) AS plans
JOIN weekly_series AS s ON level = 'product' AND series = product_id AND s.week = plans.week
