-- uses: build_fact_table
SELECT *, on_time_pct / 100 - reliability_score AS reliability_gap
FROM (
    SELECT
        supplier_id,
        if(s.reliability_score::TEXT LIKE '%nan', NULL, s.reliability_score) AS reliability_score,
        count(obs_id) AS n_rows,
        count(DISTINCT product_id) AS n_products,
        100 * (1 - avg(late_delivery)) AS on_time_pct,
        avg(lead_time_actual) AS avg_lead_time,
        stddev_samp(lead_time_actual) AS std_lead_time,
        avg(defect_rate) AS avg_defect_rate,
        coalesce(sum(shipping_cost), 0) AS total_shipping_cost
    FROM suppliers AS s LEFT JOIN (SELECT DISTINCT * FROM build_fact_table) USING (supplier_id)
    GROUP BY supplier_id, s.reliability_score
)
