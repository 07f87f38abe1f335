-- uses: americas_cohort
SELECT country, min(iso_code) AS iso_code
FROM silver_cases
SEMI JOIN americas_cohort USING (iso_code)
GROUP BY country
