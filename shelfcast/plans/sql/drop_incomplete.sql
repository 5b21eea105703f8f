-- uses: build_fact_table
SELECT *
FROM (
    SELECT
        obs_id, demand, inventory_level, units_sold, shipping_cost, defect_rate, lead_time_actual,
        stockout, holding_cost, reliability_score
    FROM build_fact_table
)
WHERE COLUMNS(*) IS NOT NULL
