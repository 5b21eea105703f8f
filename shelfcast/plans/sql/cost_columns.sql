-- uses: build_fact_table
SELECT obs_id, revenue, stockout_cost, holding_cost FROM build_fact_table
