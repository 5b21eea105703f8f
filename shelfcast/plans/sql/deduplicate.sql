-- uses: unique_observations
SELECT * EXCLUDE (received_at) FROM unique_observations
