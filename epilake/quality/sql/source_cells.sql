SELECT 'cases_dataset' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM cases_dataset) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'tests_dataset' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM tests_dataset) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'hospital_dataset' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM hospital_dataset) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'vaccination_dataset' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM vaccination_dataset) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'country_dataset' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM country_dataset) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'policy_dataset' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM policy_dataset) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
