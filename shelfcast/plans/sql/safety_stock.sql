-- uses: optimization_report
SELECT product_id, safety_stock_orig, opt_safety_stock FROM optimization_report
