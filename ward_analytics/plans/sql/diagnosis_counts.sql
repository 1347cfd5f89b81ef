-- Opening diagnosis codes of admissions begun in May 2024.
SELECT upper(trim(s.opening_icd10)) AS code, CAST(count(DISTINCT s.admission_id) AS BIGINT) AS admissions,
       CAST(count(*) AS BIGINT) AS summaries
FROM summaries s
WHERE s.admission_id IN (SELECT admission_id FROM admissions
                         WHERE admit_date >= TIMESTAMP '2024-05-01 00:00:00' AND admit_date <= TIMESTAMP '2024-05-31 00:00:00')
GROUP BY 1
