WITH parsed AS (
    SELECT iso_code, date AS raw_date, trim(date, ' ') AS written, CASE
        WHEN written SIMILAR TO '\d{4}-\d\d?-\d\d?( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?'
            THEN try_cast(split_part(written, ' ', 1) AS DATE)
        WHEN written SIMILAR TO '\d+(\.\d+)?'
            THEN try(DATE '1899-12-30' + split_part(written, '.', 1)::INTEGER)
    END AS parsed_day
    FROM cases_dataset
)
SELECT iso_code, raw_date, if(parsed_day BETWEEN '2019-01-01' AND '2024-12-31', parsed_day::VARCHAR, NULL) AS date
FROM parsed
