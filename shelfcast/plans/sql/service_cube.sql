-- uses: clean_facts
SELECT
    coalesce(nullif(concat_ws(
        ',',
        if(grouping(category) = 0, 'category', NULL),
        if(grouping(warehouse_id) = 0, 'warehouse_id', NULL),
        if(grouping(year) = 0, 'year', NULL)
    ), ''), 'total') AS grouped_by,
    category, warehouse_id, year,
    count(*) AS n_rows,
    coalesce(sum(demand), 0) AS total_demand,
    coalesce(sum(revenue), 0) AS total_revenue,
    coalesce(sum(holding_cost), 0) + coalesce(sum(stockout_cost), 0) AS total_supply_cost,
    100 * coalesce(sum(units_sold), 0) / nullif(total_demand, 0) AS fill_rate_pct,
    100 * coalesce(sum(stockout), 0) / n_rows AS stockout_rate_pct
FROM clean_facts
GROUP BY CUBE (category, warehouse_id, year)
HAVING n_rows > 0
