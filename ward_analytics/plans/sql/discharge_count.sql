-- Admissions discharged exactly at midnight of 2024-04-09; repeated rows count each time.
SELECT CAST(count(admission_id) AS BIGINT) AS discharges
FROM admissions
WHERE discharge_date = TIMESTAMP '2024-04-09 00:00:00'
