-- Admissions with no bed entry.
SELECT DISTINCT admission_id, admit_date, discharge_date, admission_room_id FROM admissions a
WHERE NOT EXISTS (SELECT 1 FROM transfers t WHERE t.admission_id = a.admission_id)
