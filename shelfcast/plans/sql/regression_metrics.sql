-- uses: prediction_pairs
SELECT
    model, count(*) AS n,
    round_even(avg(abs(e)) * 100, 0) / 100 AS mae,
    round_even(sqrt(avg(e * e)) * 100, 0) / 100 AS rmse,
    round_even(avg(abs(e) / greatest(abs(demand), 2 ** (-52))) * 10000, 0) / 100 AS mape,
    round_even(avg(abs(e / nullif(demand, 0))) * 10000, 0) / 100 AS mape_nonzero,
    round_even((1 - avg(e * e) / nullif(var_pop(demand), 0)) * 10000, 0) / 10000 AS r2
FROM (SELECT *, demand - prediction AS e FROM prediction_pairs)
GROUP BY model
