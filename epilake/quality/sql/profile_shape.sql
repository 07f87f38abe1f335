-- uses: source_columns
WITH counts (table_name, n_rows, n_distinct) AS (
    SELECT 'cases_dataset', (SELECT count(*) FROM cases_dataset), count(*) FROM (
        SELECT DISTINCT if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', NULL, COLUMNS(*))
        FROM cases_dataset
    )
    UNION ALL
    SELECT 'tests_dataset', (SELECT count(*) FROM tests_dataset), count(*) FROM (
        SELECT DISTINCT if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', NULL, COLUMNS(*))
        FROM tests_dataset
    )
    UNION ALL
    SELECT 'hospital_dataset', (SELECT count(*) FROM hospital_dataset), count(*) FROM (
        SELECT DISTINCT if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', NULL, COLUMNS(*))
        FROM hospital_dataset
    )
    UNION ALL
    SELECT 'vaccination_dataset', (SELECT count(*) FROM vaccination_dataset), count(*) FROM (
        SELECT DISTINCT if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', NULL, COLUMNS(*))
        FROM vaccination_dataset
    )
    UNION ALL
    SELECT 'country_dataset', (SELECT count(*) FROM country_dataset), count(*) FROM (
        SELECT DISTINCT if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', NULL, COLUMNS(*))
        FROM country_dataset
    )
)
SELECT table_name, n_rows, count(*)::INTEGER AS n_columns, n_rows - n_distinct AS n_duplicates
FROM counts
JOIN source_columns USING (table_name)
GROUP BY ALL
