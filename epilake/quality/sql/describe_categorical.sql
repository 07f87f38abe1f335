-- uses: source_columns, source_cells
SELECT
    table_name, column_name, coalesce(sum(n), 0)::BIGINT AS n_values, count(n) AS n_distinct,
    first(cell ORDER BY n DESC, cell) AS top_value, max(n) AS top_count
FROM source_columns
LEFT JOIN (SELECT *, count(*) AS n FROM source_cells WHERE cell IS NOT NULL GROUP BY ALL)
    USING (table_name, column_name)
WHERE stored_type = 'varchar' AND table_name <> 'policy_dataset'
GROUP BY ALL
