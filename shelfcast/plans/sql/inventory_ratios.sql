-- uses: build_fact_table
SELECT
    obs_id, inventory_level / nullif(reorder_point + 1, 0) AS inventory_ratio,
    units_sold / (demand + 1e-9) AS fill_rate
FROM build_fact_table
