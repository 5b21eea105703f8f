-- uses: current_reports
SELECT
    product_id, warehouse_id,
    count(demand) AS n_days,
    n_days / nullif(count(*) FILTER (demand > 0), 0) AS interval_days,
    (stddev_samp(demand) FILTER (demand > 0) / avg(demand) FILTER (demand > 0)) ** 2 AS size_cv2,
    CASE
        WHEN count(*) FILTER (demand > 0) < 2 THEN 'too little demand'
        WHEN interval_days < 1.32 THEN if(size_cv2 < 0.49, 'smooth', 'erratic')
        ELSE if(size_cv2 < 0.49, 'intermittent', 'lumpy')
    END AS pattern
FROM current_reports
GROUP BY product_id, warehouse_id
