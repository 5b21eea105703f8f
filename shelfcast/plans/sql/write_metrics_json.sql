-- uses: regression_metrics
SELECT model, mae, rmse, mape, r2 FROM regression_metrics
