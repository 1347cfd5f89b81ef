-- Admissions whose dates contradict each other or their bed entries.
SELECT DISTINCT admission_id, 'null_discharge' AS issue FROM admissions WHERE discharge_date IS NULL
UNION
SELECT admission_id, 'discharge_before_admit' FROM admissions
WHERE discharge_date <> TIMESTAMP '1753-01-01 00:00:00' AND CAST(discharge_date AS DATE) < CAST(admit_date AS DATE)
UNION
SELECT a.admission_id, 'transfer_before_admit' FROM admissions a JOIN transfers t ON t.admission_id = a.admission_id
WHERE CAST(t.transfer_date AS DATE) < CAST(a.admit_date AS DATE)
UNION
SELECT a.admission_id, 'transfer_after_discharge' FROM admissions a JOIN transfers t ON t.admission_id = a.admission_id
WHERE a.discharge_date <> TIMESTAMP '1753-01-01 00:00:00' AND CAST(t.transfer_date AS DATE) > CAST(a.discharge_date AS DATE)
