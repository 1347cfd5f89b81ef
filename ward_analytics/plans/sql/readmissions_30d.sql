-- Next admission of the same patient after each discharge in 2024-01-01..2024-11-30.
WITH los AS (
    SELECT DISTINCT admission_id, patient_id, service_id, admit_date, discharge_date,
           CAST(admit_date AS DATE) AS admit_day,
           CASE WHEN discharge_date IS NULL OR discharge_date = TIMESTAMP '1753-01-01 00:00:00' THEN NULL ELSE CAST(discharge_date AS DATE) END AS discharge_day
    FROM admissions
),
los2 AS (SELECT *, CAST(date_diff('day', admit_day, discharge_day) AS INTEGER) AS los_days FROM los),
nx AS (
    SELECT admission_id, patient_id, discharge_day,
           lead(admission_id) OVER w AS next_admission_id, lead(admit_day) OVER w AS next_day
    FROM los2 WINDOW w AS (PARTITION BY patient_id ORDER BY admit_date, admission_id)
)
SELECT admission_id, patient_id, next_admission_id,
       CAST(date_diff('day', discharge_day, next_day) AS INTEGER) AS days_to_next,
       coalesce(date_diff('day', discharge_day, next_day) BETWEEN 0 AND 30, false) AS readmitted
FROM nx WHERE discharge_day BETWEEN DATE '2024-01-01' AND DATE '2024-11-30'
