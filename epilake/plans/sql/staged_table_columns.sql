-- uses: source_columns, source_cells
SELECT
    upper(table_name) AS table_name,
    column_no,
    upper(column_name) AS column_name,
    CASE stored_type WHEN 'varchar' THEN 'string' WHEN 'bigint' THEN 'double' ELSE stored_type END AS bronze_type,
    count(source_cells.column_name) AS n_rows,
    count(source_cells.column_name) FILTER (cell IS NULL OR stored_type = 'double' AND cell LIKE '%nan') AS n_nulls
FROM source_columns
LEFT JOIN source_cells USING (table_name, column_name)
GROUP BY ALL
