SELECT
    upper(trim(iso_code, ' ')) AS iso_code,
    try_cast(date AS DATE) AS date,
    try_cast(round(total_tests) AS BIGINT) AS total_tests,
    try_cast(round(new_tests) AS BIGINT) AS new_tests,
    if(isfinite(new_tests_per_thousand), new_tests_per_thousand, NULL) AS new_tests_per_thousand,
    if(isfinite(new_tests_smoothed), new_tests_smoothed, NULL) AS new_tests_smoothed,
    if(isfinite(positive_rate), positive_rate, NULL) AS positive_rate,
    upper(trim(tests_units, ' ')) AS tests_units
FROM tests_dataset AS raw
WHERE upper(raw.iso_code) NOT LIKE 'OWID_%'
  AND raw.date SIMILAR TO '\d{4}-\d\d-\d\d'
  AND try_cast(raw.date AS DATE) >= DATE '0001-01-01'
