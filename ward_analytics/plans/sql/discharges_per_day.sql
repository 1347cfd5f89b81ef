-- Discharges for every day of 2023-01-01..2024-12-31, zero days included.
WITH days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY) g(d))
SELECT days.day, CAST(count(a.admission_id) AS BIGINT) AS discharges
FROM days LEFT JOIN admissions a ON a.discharge_date = CAST(days.day AS TIMESTAMP)
GROUP BY days.day
