SELECT
    product_id, date, obs_id,
    CASE WHEN demand IS NOT NULL THEN least(
        greatest(demand, avg(demand) OVER product - 3 * stddev_samp(demand) OVER product),
        avg(demand) OVER product + 3 * stddev_samp(demand) OVER product
    ) END AS demand
FROM observations
WINDOW product AS (PARTITION BY product_id)
