-- uses: full_vaccination_reports, dedupe_country_dim
WITH calendar AS (
    SELECT iso_code, unnest(generate_series(min(observed_on), max(observed_on), INTERVAL 1 DAY))::DATE AS date
    FROM full_vaccination_reports
    GROUP BY iso_code
), filled AS (
    SELECT calendar.*, observed_on, people_fully_vaccinated
    FROM calendar
    ASOF JOIN full_vaccination_reports AS reports ON calendar.iso_code = reports.iso_code AND date >= observed_on
), rated AS (
    SELECT filled.*, round(people_fully_vaccinated::HUGEINT * 100000 // nullif(population, 0) / 10) / 100 AS pct
    FROM filled
    LEFT JOIN dedupe_country_dim USING (iso_code)
)
SELECT * EXCLUDE (pct), if(pct > 100, 100, pct) AS fully_vax_pct FROM rated
