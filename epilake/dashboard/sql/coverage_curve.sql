-- uses: gold_fact_daily, cohort_names
SELECT date, if(fully_vaccinated_coverage_pct > 100, 100, fully_vaccinated_coverage_pct) AS fully_vax_pct
FROM gold_fact_daily
WHERE iso_code = (SELECT iso_code FROM cohort_names WHERE country = 'CUBA')
