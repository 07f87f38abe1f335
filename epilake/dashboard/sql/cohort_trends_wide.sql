-- uses: gold_trend, cohort_names
SELECT
    date,
    avg(new_cases_7d) FILTER (country = 'BRAZIL') AS brazil,
    avg(new_cases_7d) FILTER (country = 'CHILE') AS chile,
    avg(new_cases_7d) FILTER (country = 'UNITED STATES') AS united_states
FROM gold_trend
JOIN cohort_names USING (country, iso_code)
WHERE country IN ('BRAZIL', 'CHILE', 'UNITED STATES') AND new_cases_7d IS NOT NULL
GROUP BY date
