-- uses: plan_pairs
SELECT
    model, year(week)::INT AS year,
    count(*) FILTER (is_usable) AS n_usable,
    count(*) FILTER (is_usable IS NOT TRUE) AS n_unusable,
    avg((actual BETWEEN lo80 AND hi80)::INT) FILTER (is_usable) AS coverage80,
    avg((actual BETWEEN lo95 AND hi95)::INT) FILTER (is_usable) AS coverage95,
    avg(hi80 - lo80) FILTER (is_usable) AS avg_width80,
    avg(hi95 - lo95) FILTER (is_usable) AS avg_width95
FROM (
    SELECT
        *,
        (lo95 + lo80 + hi80 + hi95)::TEXT NOT LIKE '%nan'
            AND lo95 <= lo80 AND lo80 <= hi80 AND hi80 <= hi95 AS is_usable
    FROM plan_pairs
)
GROUP BY ALL
