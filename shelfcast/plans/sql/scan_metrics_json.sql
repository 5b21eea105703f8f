WITH documents AS (
    SELECT
        run_id,
        TRY_CAST(coalesce(body, '{"random_forest": {}, "boosted_trees": {}}') AS JSON) AS doc
    FROM metric_files
),
members AS (
    SELECT run_id, unnest(map_entries(doc::MAP(VARCHAR, JSON)), recursive := true)
    FROM documents
    WHERE json_type(doc) = 'OBJECT'
),
numbers AS (
    SELECT run_id, key AS model, [
        CASE WHEN json_type(figure) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN figure::DOUBLE END
        FOR figure IN json_extract(value, ['MAE', 'RMSE', 'MAPE', 'R2'])
    ] AS figures
    FROM members
    QUALIFY bool_and(json_type(value) IS NOT DISTINCT FROM 'OBJECT') OVER (PARTITION BY run_id)
)
SELECT run_id, model, figures[1] AS mae, figures[2] AS rmse, figures[3] AS mape, figures[4] AS r2
FROM numbers
