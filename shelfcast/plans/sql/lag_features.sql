-- uses: build_feature_table
SELECT obs_id, COLUMNS('demand_lag') FROM build_feature_table
