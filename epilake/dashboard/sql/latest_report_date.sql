-- uses: silver_cases
SELECT max(date) AS max_dt FROM silver_cases
