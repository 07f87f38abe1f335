-- uses: profile_columns, profile_shape, describe_categorical, describe_numeric
SELECT
    table_name, column_name, data_type, n_rows, n_columns, n_duplicates, n_missing, n_distinct, top_value, top_count,
    mean, stddev, min_value, q1, median, q3, max_value
FROM profile_columns
JOIN profile_shape USING (table_name)
LEFT JOIN describe_categorical USING (table_name, column_name)
LEFT JOIN describe_numeric USING (table_name, column_name)
