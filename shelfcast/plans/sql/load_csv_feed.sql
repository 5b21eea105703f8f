WITH records AS (
    SELECT
        line_id,
        regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){11}') AS is_sound,
        [
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
                .nullif('').nullif('NA').nullif('NaN')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS f
    FROM feed_lines
    WHERE line NOT IN (
        '',
        'date,product_id,supplier_id,warehouse_id,region,demand,inventory_level,units_ordered,'
        || 'lead_time_actual,defect_rate,shipping_cost'
    )
),
checked AS (
    SELECT
        line_id,
        coalesce(
            is_sound AND f[2] IS NOT NULL AND f[4] IS NOT NULL
            AND regexp_full_match(f[1], '\d{4}-\d\d-\d\d')
            AND TRY_CAST(f[1] AS DATE) >= DATE '0001-01-01'
            AND [x FOR x IN f[6:9] IF NOT regexp_full_match(x, '-?\d{1,18}(\.0)?')] = []
            AND [
                x FOR x IN f[10:11]
                IF NOT regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    OR isinf(TRY_CAST(x AS DOUBLE))
            ] = [],
            false
        ) AS is_valid,
        if(is_valid, f, NULL) AS v
    FROM records
)
SELECT
    line_id, is_valid, v[1]::DATE AS date, v[2] AS product_id, v[3] AS supplier_id,
    v[4] AS warehouse_id, v[5] AS region, v[6]::BIGINT AS demand, v[7]::BIGINT AS inventory_level,
    v[8]::BIGINT AS units_ordered, v[9]::BIGINT AS lead_time_actual, v[10]::DOUBLE AS defect_rate,
    v[11]::DOUBLE AS shipping_cost
FROM checked
