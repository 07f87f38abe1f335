-- uses: country_days, silver_policies
WITH policies AS (
    SELECT DISTINCT ON (iso_code, date) *
    FROM silver_policies
    WHERE date IS NOT NULL AND stringency_index IS NOT NULL
    ORDER BY stringency_index DESC, c6_stay_at_home_requirements DESC
)
SELECT
    days.iso_code, days.date, daily_cases, policies.date AS policy_date, stringency_index, c6_stay_at_home_requirements
FROM country_days AS days
ASOF LEFT JOIN policies ON days.iso_code = policies.iso_code AND days.date >= policies.date
