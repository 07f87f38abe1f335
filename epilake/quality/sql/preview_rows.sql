SELECT * FROM cases_dataset ORDER BY iso_code, date, COLUMNS(*) LIMIT 5
