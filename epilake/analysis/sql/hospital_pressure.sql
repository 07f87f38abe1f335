-- uses: silver_hospital, dedupe_country_dim
SELECT
    iso_code, date_trunc('month', date)::DATE AS month_start, count(DISTINCT date) AS days_reported,
    max(hosp_patients) AS peak_patients, first(date ORDER BY hosp_patients DESC, date) AS peak_date,
    max(icu_patients) AS peak_icu_patients,
    CASE WHEN population > 0 AND hospital_beds_per_thousand > 0
        THEN max(hosp_patients)::DOUBLE * 100 / (population * hospital_beds_per_thousand / 1000) END AS bed_share_pct
FROM silver_hospital
LEFT JOIN dedupe_country_dim USING (iso_code)
WHERE hosp_patients IS NOT NULL
GROUP BY iso_code, month_start, population, hospital_beds_per_thousand
