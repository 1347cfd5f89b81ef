-- One fact row per admission with keys that resolve.
SELECT a.admission_id,
       (SELECT any_value(patient_id) FROM patients p WHERE p.patient_id = a.patient_id) AS patient_id,
       (SELECT any_value(insurer_id) FROM insurers i WHERE i.insurer_id = a.insurer_id) AS insurer_id,
       (SELECT any_value(service_id) FROM services s WHERE s.service_id = a.service_id) AS service_id,
       (SELECT any_value(physician_id) FROM physicians m WHERE m.physician_id = a.physician_id) AS physician_id,
       (SELECT any_value(u.unit_id) FROM rooms r JOIN units u ON u.unit_id = r.unit_id WHERE r.room_id = a.admission_room_id) AS unit_id,
       CAST(admit_date AS DATE) AS admit_day,
       CASE WHEN discharge_date <> TIMESTAMP '1753-01-01' THEN CAST(discharge_date AS DATE) END AS discharge_day,
       CAST(CASE WHEN discharge_date <> TIMESTAMP '1753-01-01' THEN CAST(discharge_date AS DATE) - CAST(admit_date AS DATE) END AS INTEGER) AS los_days,
       discharge_date IS NOT DISTINCT FROM TIMESTAMP '1753-01-01' AS is_open,
       upper(trim(current_icd10)) AS diagnosis,
       coalesce((SELECT list_sort(list(DISTINCT upper(trim(opening_icd10))) FILTER (opening_icd10 IS NOT NULL))
                 FROM summaries s WHERE s.admission_id = a.admission_id), []) AS opening_codes,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM transfers) t WHERE t.admission_id = a.admission_id) AS bed_entries,
       (SELECT count(DISTINCT room_id) FROM transfers t WHERE t.admission_id = a.admission_id) AS rooms_used
FROM (SELECT DISTINCT * FROM admissions) a
