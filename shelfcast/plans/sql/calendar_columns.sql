SELECT
    obs_id, date, (isodow(date) - 1)::INT AS day_of_week, month(date)::INT AS month,
    quarter(date)::INT AS quarter, year(date)::INT AS year, (isodow(date) >= 6)::INT AS is_weekend
FROM observations
