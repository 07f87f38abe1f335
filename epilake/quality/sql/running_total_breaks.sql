-- uses: silver_cases
WITH kept AS (
    SELECT DISTINCT ON (iso_code, country, date) iso_code, country, date, total_cases, new_cases
    FROM silver_cases
    WHERE country IS NOT NULL AND total_cases IS NOT NULL
    ORDER BY total_cases DESC, new_cases DESC
)
SELECT
    iso_code, country, date, previous_total, total_cases, new_cases,
    total_cases - previous_total - new_cases AS unexplained, total_cases < previous_total AS total_fell
FROM kept
JOIN (SELECT iso_code, country, date + 1 AS date, total_cases AS previous_total FROM kept)
    USING (iso_code, country, date)
WHERE total_fell OR unexplained <> 0
