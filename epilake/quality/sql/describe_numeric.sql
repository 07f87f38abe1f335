-- uses: source_columns, source_cells
SELECT
    table_name, column_name, count(number) AS n_values, avg(number) AS mean, stddev_samp(number) AS stddev,
    min(number) AS min_value, quantile_cont(number, 0.25) AS q1, quantile_cont(number, 0.5) AS median,
    quantile_cont(number, 0.75) AS q3, max(number) AS max_value
FROM source_columns
LEFT JOIN (SELECT *, try_cast(cell AS DOUBLE) AS number FROM source_cells WHERE isfinite(number))
    USING (table_name, column_name)
WHERE stored_type = 'double' AND table_name <> 'policy_dataset'
GROUP BY ALL
