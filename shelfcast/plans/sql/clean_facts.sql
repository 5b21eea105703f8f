-- uses: filled_facts
SELECT
    obs_id, date, product_id, supplier_id, warehouse_id, region,
    least(
        greatest(demand, avg(demand) OVER product - 3 * stddev_samp(demand) OVER product),
        avg(demand) OVER product + 3 * stddev_samp(demand) OVER product
    ) AS demand,
    inventory_level, units_sold, units_ordered, lead_time_actual, defect_rate, shipping_cost,
    stockout, category, unit_cost, lead_time_days, reorder_point, safety_stock, reliability_score,
    revenue, stockout_cost, holding_cost, day_of_week, month, quarter, year, is_weekend,
    late_delivery
FROM filled_facts
WINDOW product AS (PARTITION BY product_id)
