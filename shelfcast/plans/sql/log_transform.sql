SELECT
    obs_id, demand, inventory_level,
    CASE WHEN demand >= 0 THEN ln(1 + demand) END AS log_demand,
    CASE WHEN inventory_level >= 0 THEN ln(1 + inventory_level) END AS log_inventory
FROM observations
