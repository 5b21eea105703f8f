SELECT * REPLACE (
    if(reliability_score::TEXT LIKE '%nan', NULL, reliability_score) AS reliability_score
)
FROM suppliers
