-- uses: build_feature_table, clean_facts
WITH features AS (
    SELECT
        c.shipping_cost, c.reliability_score, c.quarter, c.is_weekend,
        f.* EXCLUDE (demand_rolling_std_30d)
    FROM build_feature_table AS f JOIN clean_facts AS c USING (obs_id)
)
SELECT
    obs_id, product_id, date,
    row_number() OVER in_order - 1 AS position,
    if(row_number() OVER in_order > count(*) OVER () - ceil(count(*) OVER () / 5), 'test', 'train')
        AS split,
    demand,
    * EXCLUDE (obs_id, product_id, date, demand)
FROM features
WHERE COLUMNS(*) IS NOT NULL
WINDOW in_order AS (ORDER BY product_id, date, obs_id)
