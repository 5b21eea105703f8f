-- uses: current_reports
SELECT
    product_id, last_day(date) AS month_end,
    count(*) AS n_rows,
    coalesce(sum(demand), 0)::BIGINT AS total_demand,
    coalesce(sum(least(demand, inventory_level)) FILTER (demand + inventory_level IS NOT NULL), 0)
        ::BIGINT AS units_sold,
    count(*) FILTER (demand > inventory_level) AS stockout_days
FROM current_reports
GROUP BY ALL
