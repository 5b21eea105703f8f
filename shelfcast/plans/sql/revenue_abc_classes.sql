-- uses: optimization_report
SELECT
    product_id,
    row_number() OVER best_first AS rank,
    total_revenue,
    total_revenue / sum(total_revenue) OVER () AS revenue_share,
    sum(total_revenue) OVER best_first / sum(total_revenue) OVER () AS cumulative_share,
    CASE WHEN cumulative_share - revenue_share < 0.80 THEN 'A'
        WHEN cumulative_share - revenue_share < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM optimization_report
WHERE total_revenue > 0
WINDOW best_first AS (ORDER BY total_revenue DESC, product_id)
