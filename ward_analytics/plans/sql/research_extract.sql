-- Admissions whose traits at least five patients share.
WITH a AS (
    SELECT DISTINCT admission_id, patient_id, CAST(date_trunc('quarter', admit_date) AS DATE) AS q, CAST(date_trunc('year', admit_date) AS DATE) AS y,
           (SELECT any_value(unit_id) FROM rooms WHERE room_id = admission_room_id) AS unit_id,
           nullif(left(upper(trim(current_icd10)), 1), '') AS diagnosis,
           CAST(CASE WHEN discharge_date <> TIMESTAMP '1753-01-01' THEN CAST(discharge_date AS DATE) - CAST(admit_date AS DATE) END AS INTEGER) AS los_days
    FROM admissions
),
f AS (SELECT *, count(DISTINCT patient_id) OVER (PARTITION BY q, unit_id, diagnosis) AS n FROM a),
c AS (SELECT *, count(DISTINCT patient_id) OVER (PARTITION BY y, unit_id) AS k FROM f WHERE n < 5)
SELECT 1 AS level, q AS period_start, unit_id, diagnosis, los_days FROM f WHERE n >= 5
UNION ALL SELECT 2, y, unit_id, NULL, los_days FROM c WHERE k >= 5
