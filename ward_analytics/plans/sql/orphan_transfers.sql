-- Bed entries naming no known admission.
SELECT * FROM transfers t WHERE NOT EXISTS (SELECT 1 FROM admissions a WHERE a.admission_id = t.admission_id)
