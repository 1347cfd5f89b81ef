-- Admissions begun 2024-05-01..2024-05-31 per insurer name; known insurer codes only.
SELECT rtrim(i.insurer_name) AS insurer_name, CAST(count(a.admission_id) AS BIGINT) AS admissions
FROM admissions a
JOIN insurers i ON i.insurer_id = a.insurer_id
WHERE a.admit_date >= TIMESTAMP '2024-05-01 00:00:00' AND a.admit_date <= TIMESTAMP '2024-05-31 00:00:00'
GROUP BY 1
ORDER BY insurer_name ASC NULLS FIRST
