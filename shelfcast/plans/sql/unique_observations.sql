SELECT DISTINCT * REPLACE (
    if(defect_rate::TEXT LIKE '%nan', NULL, defect_rate) AS defect_rate,
    if(shipping_cost::TEXT LIKE '%nan', NULL, shipping_cost) AS shipping_cost
)
FROM observations
