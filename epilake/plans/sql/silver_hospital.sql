SELECT
    upper(trim(iso_code, ' ')) AS iso_code,
    try_cast(date AS DATE) AS date,
    try_cast(round(icu_patients) AS BIGINT) AS icu_patients,
    if(isfinite(icu_patients_per_million), icu_patients_per_million, NULL) AS icu_patients_per_million,
    try_cast(round(hosp_patients) AS BIGINT) AS hosp_patients,
    if(isfinite(hosp_patients_per_million), hosp_patients_per_million, NULL) AS hosp_patients_per_million,
    if(isfinite(weekly_icu_admissions), weekly_icu_admissions, NULL) AS weekly_icu_admissions,
    if(isfinite(weekly_hosp_admissions), weekly_hosp_admissions, NULL) AS weekly_hosp_admissions
FROM hospital_dataset AS raw
WHERE upper(raw.iso_code) NOT LIKE 'OWID_%'
  AND raw.date SIMILAR TO '\d{4}-\d\d-\d\d'
  AND try_cast(raw.date AS DATE) >= DATE '0001-01-01'
