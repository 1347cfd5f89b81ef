-- Admission ids in several rows and whether the copies agree.
WITH v AS (SELECT admission_id, count(*) AS n FROM admissions GROUP BY ALL),
w AS (SELECT DISTINCT * FROM admissions)
SELECT a.admission_id, CAST(count(*) AS BIGINT) AS copies,
       (SELECT count(*) FROM w WHERE w.admission_id IS NOT DISTINCT FROM a.admission_id) = 1 AS identical
FROM admissions a GROUP BY a.admission_id HAVING count(*) >= 2
