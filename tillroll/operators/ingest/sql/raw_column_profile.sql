WITH fields AS (SELECT column_name FROM (DESCRIBE staged_rows) WHERE column_name <> 'row_id'),
cells AS (
    FROM staged_rows
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
),
commonest AS (
    SELECT DISTINCT ON (column_name) column_name, value AS top_value, count(*) AS top_count
    FROM cells
    WHERE value IS NOT NULL
    GROUP BY column_name, value
    ORDER BY top_count DESC, value
)
SELECT
    column_name,
    count(row_id) FILTER (value IS NULL) AS null_count,
    count(*) FILTER (value = '') AS empty_count,
    count(*) FILTER (value <> trim(value, ' ')) AS padded_count,
    count(DISTINCT value) AS distinct_count,
    max(length(value))::INTEGER AS max_length,
    top_value,
    top_count
FROM fields
LEFT JOIN cells USING (column_name)
LEFT JOIN commonest USING (column_name)
GROUP BY ALL
