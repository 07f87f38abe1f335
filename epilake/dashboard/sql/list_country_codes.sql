-- uses: silver_cases
SELECT DISTINCT iso_code FROM silver_cases
