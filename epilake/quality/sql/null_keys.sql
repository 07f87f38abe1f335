SELECT 'cases_dataset' AS tbl, count(*) AS n_rows, count(*) - count(iso_code || date) AS null_keys
FROM cases_dataset
UNION ALL
SELECT 'tests_dataset' AS tbl, count(*) AS n_rows, count(*) - count(iso_code || date) AS null_keys
FROM tests_dataset
UNION ALL
SELECT 'hospital_dataset' AS tbl, count(*) AS n_rows, count(*) - count(iso_code || date) AS null_keys
FROM hospital_dataset
UNION ALL
SELECT 'vaccination_dataset' AS tbl, count(*) AS n_rows, count(*) - count(iso_code || date) AS null_keys
FROM vaccination_dataset
UNION ALL
SELECT 'policy_dataset' AS tbl, count(*) AS n_rows, count(*) - count(iso_code || date) AS null_keys
FROM policy_dataset
