-- uses: source_columns, source_cells
WITH missing AS (
    SELECT table_name, column_name, count(*) AS n
    FROM source_columns
    JOIN source_cells USING (table_name, column_name)
    WHERE cell IS NULL OR stored_type = 'double' AND cell LIKE '%nan'
    GROUP BY ALL
)
SELECT
    table_name, column_name, column_no,
    replace(stored_type, 'varchar', 'string') AS data_type,
    coalesce(n, 0) AS n_missing
FROM source_columns
LEFT JOIN missing USING (table_name, column_name)
WHERE table_name <> 'policy_dataset'
