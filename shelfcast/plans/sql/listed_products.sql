SELECT * REPLACE (if(unit_cost::TEXT LIKE '%nan', NULL, unit_cost) AS unit_cost) FROM products
