SELECT
    upper(trim(iso_code, ' ')) AS iso_code,
    CASE
        WHEN unix_day <= DATE '9999-12-31' - DATE '1970-01-01' THEN DATE '1970-01-01' + unix_day::INTEGER
        WHEN date BETWEEN 10000000 AND 99999999 THEN try_strptime(date::VARCHAR, '%Y%m%d')::DATE
    END AS date,
    if(isfinite(stringencyindex), stringencyindex, NULL) AS stringency_index,
    if(isfinite(COLUMNS('^[ch]\d_.*')), COLUMNS('^[ch]\d_.*'), NULL) AS '\0'
FROM (
    SELECT *, CASE
        WHEN date >= 1000000000000000000 THEN date // 86400000000000
        WHEN date >= 1000000000000 THEN date // 86400000
        WHEN date >= 1000000000 THEN date // 86400
    END AS unix_day
    FROM policy_dataset
)
