-- uses: build_fact_table
SELECT *, avg(avg_inventory) OVER () AS overall_avg_inventory
FROM (
    SELECT
        date - dayofweek(date)::INT AS week,
        count(DISTINCT date)::INT AS n_dates,
        coalesce(sum(demand), 0)::BIGINT AS total_demand,
        coalesce(sum(revenue), 0) AS total_revenue,
        avg(inventory_level) AS avg_inventory,
        coalesce(sum(stockout), 0)::BIGINT AS stockout_days
    FROM build_fact_table
    GROUP BY week
)
