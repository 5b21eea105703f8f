-- uses: optimization_report
SELECT product_id, reorder_point_orig, opt_reorder_point FROM optimization_report
