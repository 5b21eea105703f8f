-- uses: build_fact_table
SELECT obs_id, lead_time_actual, lead_time_days, late_delivery FROM build_fact_table
