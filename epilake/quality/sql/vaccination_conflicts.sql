-- uses: silver_vaccination, dedupe_country_dim
WITH found AS (
    SELECT iso_code, date, unnest([
        if(people_vaccinated > total_vaccinations, 'people_over_doses', NULL),
        if(people_fully_vaccinated > people_vaccinated, 'fully_over_people', NULL),
        if(total_boosters > total_vaccinations, 'boosters_over_doses', NULL),
        if(people_vaccinated > population, 'people_over_population', NULL)
    ]) AS conflict
    FROM silver_vaccination
    LEFT JOIN dedupe_country_dim USING (iso_code)
)
SELECT iso_code, conflict, count(DISTINCT date) AS n_days, min(date) AS first_date, max(date) AS last_date
FROM found
WHERE conflict IS NOT NULL
GROUP BY ALL
