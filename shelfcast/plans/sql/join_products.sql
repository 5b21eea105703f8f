-- uses: listed_products
SELECT product_id, obs_id, category, unit_cost, lead_time_days, reorder_point, safety_stock
FROM observations JOIN listed_products USING (product_id)
