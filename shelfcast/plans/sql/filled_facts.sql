-- uses: build_fact_table
WITH facts AS (SELECT DISTINCT * FROM build_fact_table),
numbers AS (
    SELECT
        product_id, date, obs_id, demand, inventory_level, units_sold, units_ordered,
        lead_time_actual, defect_rate, shipping_cost, stockout, unit_cost, lead_time_days,
        reorder_point, safety_stock, reliability_score, revenue, stockout_cost, holding_cost,
        late_delivery
    FROM facts
),
filled AS (
    SELECT obs_id, coalesce(
        last_value(COLUMNS(* EXCLUDE (product_id, date, obs_id))::DOUBLE IGNORE NULLS)
            OVER (ORDER BY product_id, date, obs_id),
        median(COLUMNS(* EXCLUDE (product_id, date, obs_id))::DOUBLE) OVER ()
    ) AS '\0'
    FROM numbers
)
SELECT
    filled.*, date, product_id, supplier_id, warehouse_id, region, category,
    day_of_week, month, quarter, year, is_weekend
FROM filled JOIN facts USING (obs_id)
