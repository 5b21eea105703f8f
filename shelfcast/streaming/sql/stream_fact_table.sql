-- uses: build_fact_table
SELECT DISTINCT * FROM build_fact_table
