-- uses: silver_cases, silver_tests, silver_hospital, silver_vaccination, silver_dim_country, silver_dim_country_meta
SELECT *
FROM (
    SELECT 'silver_cases', (SELECT count(*) FROM cases_dataset),
        count(*), count(DISTINCT iso_code), min(date), max(date) FROM silver_cases
    UNION ALL
    SELECT 'silver_tests', (SELECT count(*) FROM tests_dataset),
        count(*), count(DISTINCT iso_code), min(date), max(date) FROM silver_tests
    UNION ALL
    SELECT 'silver_hospital', (SELECT count(*) FROM hospital_dataset),
        count(*), count(DISTINCT iso_code), min(date), max(date) FROM silver_hospital
    UNION ALL
    SELECT 'silver_vaccination', (SELECT count(*) FROM vaccination_dataset),
        count(*), count(DISTINCT iso_code), min(date), max(date) FROM silver_vaccination
    UNION ALL
    SELECT 'silver_dim_country', (SELECT count(*) FROM country_dataset),
        count(*), count(DISTINCT iso_code), NULL, NULL FROM silver_dim_country
    UNION ALL
    SELECT 'silver_dim_country_meta', (SELECT count(*) FROM country_meta),
        count(*), count(DISTINCT iso_code), NULL, NULL FROM silver_dim_country_meta
) AS sizes (table_name, n_source_rows, n_rows, n_codes, first_date, last_date)
