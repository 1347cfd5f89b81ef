-- The admissions rows discharged exactly at midnight of 2024-04-09.
SELECT *
FROM admissions
WHERE discharge_date = TIMESTAMP '2024-04-09 00:00:00'
