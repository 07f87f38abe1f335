-- uses: raw_panel_keys
SELECT table_name, iso_code AS raw_code, date AS raw_date, CASE
    WHEN iso_code IS NULL THEN 'null_code'
    WHEN (date SIMILAR TO '\d{4}-\d\d-\d\d' AND try_cast(date AS DATE) >= DATE '0001-01-01') IS NOT TRUE THEN 'bad_date'
    WHEN upper(iso_code) LIKE 'OWID_%' THEN 'aggregate'
END AS reason
FROM raw_panel_keys
WHERE reason IS NOT NULL
