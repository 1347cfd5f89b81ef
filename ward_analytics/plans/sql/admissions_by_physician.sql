-- Admissions begun in May 2024 per physician.
SELECT a.physician_id, p.physician_name, CAST(count(*) AS BIGINT) AS admissions
FROM admissions a JOIN physicians p ON p.physician_id = a.physician_id
WHERE a.admit_date >= TIMESTAMP '2024-05-01 00:00:00' AND a.admit_date <= TIMESTAMP '2024-05-31 00:00:00'
GROUP BY a.physician_id, p.physician_name
