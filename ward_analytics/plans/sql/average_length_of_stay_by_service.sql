-- Mean and longest stay per service for discharges in 2024.
WITH los AS (
    SELECT DISTINCT admission_id, patient_id, service_id, admit_date, discharge_date,
           CAST(admit_date AS DATE) AS admit_day,
           CASE WHEN discharge_date IS NULL OR discharge_date = TIMESTAMP '1753-01-01 00:00:00' THEN NULL ELSE CAST(discharge_date AS DATE) END AS discharge_day
    FROM admissions
),
los2 AS (SELECT *, CAST(date_diff('day', admit_day, discharge_day) AS INTEGER) AS los_days FROM los)
SELECT l.service_id, s.service_name, CAST(count(*) AS BIGINT) AS discharges, avg(l.los_days) AS avg_los_days,
       CAST(max(l.los_days) AS INTEGER) AS max_los_days
FROM los2 l JOIN services s ON s.service_id = l.service_id
WHERE l.discharge_day BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND l.los_days >= 0
GROUP BY l.service_id, s.service_name
