-- uses: optimization_report
SELECT product_id, total_revenue, total_supply_cost, gross_margin_pct FROM optimization_report
