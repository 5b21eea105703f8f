-- uses: build_fact_table
WITH measures AS (
    SELECT
        demand, inventory_level, units_sold, shipping_cost, defect_rate, lead_time_actual,
        holding_cost, units_sold / (demand + 1e-9) AS fill_rate
    FROM build_fact_table
),
figures AS (
    SELECT [
        avg(COLUMNS(*)), median(COLUMNS(*)::DOUBLE), stddev_samp(COLUMNS(*)), min(COLUMNS(*)),
        max(COLUMNS(*)), quantile_cont(COLUMNS(*)::DOUBLE, 0.25),
        quantile_cont(COLUMNS(*)::DOUBLE, 0.75)
    ] AS '\0'
    FROM measures
)
SELECT
    variable,
    unnest(['mean', 'median', 'sd', 'min', 'max', 'p25', 'p75']) AS stat,
    unnest(of_variable) AS value
FROM (UNPIVOT figures ON COLUMNS(*) INTO NAME variable VALUE of_variable)
