-- uses: build_feature_table
SELECT obs_id, COLUMNS('demand_rolling_mean') FROM build_feature_table
