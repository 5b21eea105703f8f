SELECT
    obs_id, demand, inventory_level,
    CASE WHEN demand + inventory_level IS NOT NULL THEN least(demand, inventory_level) END
        AS units_sold,
    (demand > inventory_level)::INT AS stockout
FROM observations
