-- uses: optimization_report
SELECT product_id, annual_demand, holding_cost_pu, eoq FROM optimization_report
