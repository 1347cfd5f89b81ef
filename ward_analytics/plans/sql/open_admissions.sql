-- Admissions still open on 2025-01-01 and their days in hospital.
WITH op AS (SELECT DISTINCT * FROM admissions WHERE discharge_date = TIMESTAMP '1753-01-01 00:00:00')
SELECT op.admission_id, op.patient_id, op.admit_date, r.unit_id,
       CAST(date_diff('day', CAST(op.admit_date AS DATE), DATE '2025-01-01') AS INTEGER) AS days_in
FROM op LEFT JOIN rooms r ON r.room_id = op.admission_room_id
