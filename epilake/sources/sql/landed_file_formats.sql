SELECT
    file_path,
    octet_length(content) AS size_bytes,
    file_path SIMILAR TO '[^/]*/[^./][^/]*\.(csv|CSV|xlsx|XLSX|xls|XLS)' AS accepted,
    if(accepted, upper(regexp_extract(file_path, '(?s)/(.*)\.', 1)), NULL) AS table_name,
    CASE
        WHEN accepted AND file_path NOT ILIKE '%.csv' AND hex(content[:4]) = '504B0304' THEN 'workbook'
        WHEN accepted THEN 'text'
    END AS file_format
FROM landed_files
