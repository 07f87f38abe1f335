SELECT table_name, column_name, ordinal_position::INTEGER AS column_no, lower(data_type) AS stored_type
FROM information_schema.columns
WHERE table_name IN (
    'cases_dataset', 'tests_dataset', 'hospital_dataset', 'vaccination_dataset', 'country_dataset', 'policy_dataset'
)
