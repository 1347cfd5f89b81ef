-- Episodes of continuous care: an admission joins the episode when it begins at most one day
-- after the furthest day reached by the patient's earlier admissions.
WITH a AS (
    SELECT DISTINCT admission_id, patient_id, admit_date, discharge_date FROM admissions
),
r AS (
    SELECT admission_id, patient_id, CAST(admit_date AS DATE) AS admit_day,
           CASE WHEN discharge_date = TIMESTAMP '1753-01-01 00:00:00' THEN DATE '2025-01-01'
                WHEN discharge_date IS NULL THEN CAST(admit_date AS DATE)
                ELSE greatest(CAST(admit_date AS DATE), CAST(discharge_date AS DATE)) END AS reach
    FROM a
),
m AS (
    SELECT *, max(reach) OVER (PARTITION BY patient_id ORDER BY admit_day, admission_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_reach
    FROM r
),
s AS (
    SELECT *, CASE WHEN before_reach IS NULL OR admit_day > before_reach + INTERVAL 1 DAY THEN 1 ELSE 0 END AS starts
    FROM m
),
g AS (
    SELECT *, sum(starts) OVER (PARTITION BY patient_id ORDER BY admit_day, admission_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode_no
    FROM s
),
e AS (
    SELECT *, first_value(admission_id) OVER (PARTITION BY patient_id, episode_no ORDER BY admit_day, admission_id) AS episode_id
    FROM g
)
SELECT admission_id, patient_id, episode_id,
       CAST(row_number() OVER (PARTITION BY patient_id, episode_no ORDER BY admit_day, admission_id) AS INTEGER) AS episode_seq,
       CAST(count(*) OVER (PARTITION BY patient_id, episode_no) AS INTEGER) AS episode_size
FROM e
