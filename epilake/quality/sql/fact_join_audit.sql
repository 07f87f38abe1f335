-- uses: silver_panel_days
WITH case_days AS (
    SELECT unnest(['silver_tests', 'silver_hospital', 'silver_vaccination']) AS panel, iso_code, date, cnt AS case_rows
    FROM silver_panel_days
    WHERE table_name = 'silver_cases'
), panel_days AS (
    SELECT table_name AS panel, iso_code, date, cnt AS panel_rows
    FROM silver_panel_days
    WHERE table_name <> 'silver_cases'
)
SELECT
    panel,
    iso_code,
    count(case_rows + panel_rows) AS matched_days,
    count(*) FILTER (panel_rows IS NULL) AS unmatched_days,
    count(*) FILTER (case_rows IS NULL) AS lost_days,
    count(case_rows) FILTER (panel_rows > 1) AS multiplying_days
FROM case_days
FULL JOIN panel_days USING (panel, iso_code, date)
GROUP BY ALL
