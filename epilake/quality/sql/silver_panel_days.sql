-- uses: silver_cases, silver_tests, silver_hospital, silver_vaccination
SELECT 'silver_cases' AS table_name, iso_code, date, count(*) AS cnt FROM silver_cases GROUP BY ALL
UNION ALL
SELECT 'silver_tests' AS table_name, iso_code, date, count(*) AS cnt FROM silver_tests GROUP BY ALL
UNION ALL
SELECT 'silver_hospital' AS table_name, iso_code, date, count(*) AS cnt FROM silver_hospital GROUP BY ALL
UNION ALL
SELECT 'silver_vaccination' AS table_name, iso_code, date, count(*) AS cnt FROM silver_vaccination GROUP BY ALL
