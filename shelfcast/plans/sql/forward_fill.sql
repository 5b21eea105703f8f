-- uses: filled_facts
SELECT
    product_id, date, obs_id, demand, inventory_level, units_ordered, lead_time_actual, defect_rate,
    shipping_cost
FROM filled_facts
