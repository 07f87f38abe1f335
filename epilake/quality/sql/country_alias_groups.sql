-- uses: silver_cases, silver_dim_country_meta
WITH RECURSIVE labels AS (
    FROM (
        SELECT iso_code, country AS label FROM silver_cases
        UNION SELECT iso_code, country_name FROM silver_dim_country_meta
    )
    WHERE iso_code <> ''
), reached (iso_code, other) AS (
    SELECT iso_code, iso_code FROM labels
    UNION
    SELECT reached.iso_code, namesake.iso_code
    FROM reached
    JOIN labels AS own ON own.iso_code = reached.other AND own.label <> ''
    JOIN labels AS namesake ON namesake.label = own.label
)
SELECT iso_code, min(other) AS group_code, count(*) AS group_size FROM reached GROUP BY iso_code
