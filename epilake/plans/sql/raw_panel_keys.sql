SELECT 'cases_dataset' AS table_name, iso_code, date FROM cases_dataset
UNION ALL
SELECT 'tests_dataset' AS table_name, iso_code, date FROM tests_dataset
UNION ALL
SELECT 'hospital_dataset' AS table_name, iso_code, date FROM hospital_dataset
UNION ALL
SELECT 'vaccination_dataset' AS table_name, iso_code, date FROM vaccination_dataset
