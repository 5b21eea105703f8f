-- uses: product_scorecard
SELECT fill_band, stockout_band, margin_band, count(*) AS n_products
FROM product_scorecard
GROUP BY ALL
