-- Calendar days in hospital for every admission.
WITH los AS (
    SELECT DISTINCT admission_id, patient_id, service_id, admit_date, discharge_date,
           CAST(admit_date AS DATE) AS admit_day,
           CASE WHEN discharge_date IS NULL OR discharge_date = TIMESTAMP '1753-01-01 00:00:00' THEN NULL ELSE CAST(discharge_date AS DATE) END AS discharge_day
    FROM admissions
),
los2 AS (SELECT *, CAST(date_diff('day', admit_day, discharge_day) AS INTEGER) AS los_days FROM los)
SELECT admission_id, admit_day, discharge_day, los_days FROM los2
