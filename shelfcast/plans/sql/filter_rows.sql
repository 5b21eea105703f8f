-- uses: build_fact_table
SELECT * FROM build_fact_table WHERE stockout = 1
