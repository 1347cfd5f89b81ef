-- Admissions per insurer name for each month of 2023-01..2024-12, month bounds as midnights.
WITH months AS (
    SELECT CAST(m AS DATE) AS month FROM generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) g(m)
)
SELECT months.month, rtrim(i.insurer_name) AS insurer_name, CAST(count(*) AS BIGINT) AS admissions
FROM months
JOIN admissions a ON a.admit_date >= CAST(months.month AS TIMESTAMP)
                 AND a.admit_date <= CAST(last_day(months.month) AS TIMESTAMP)
JOIN insurers i ON i.insurer_id = a.insurer_id
GROUP BY 1, 2
