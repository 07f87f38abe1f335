-- uses: silver_cases
SELECT DISTINCT iso_code
FROM silver_cases
WHERE continent IN ('NORTH AMERICA', 'SOUTH AMERICA', 'CENTRAL AMERICA', 'CARIBBEAN', 'LATIN AMERICA', 'AMERICAS')
