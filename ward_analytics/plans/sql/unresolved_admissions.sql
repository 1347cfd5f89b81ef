-- Admissions whose patient, service, physician, room or unit cannot be found.
WITH a AS (SELECT DISTINCT admission_id, patient_id, service_id, physician_id, admission_room_id FROM admissions),
f AS (
    SELECT a.admission_id,
           NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = a.patient_id) AS missing_patient,
           NOT EXISTS (SELECT 1 FROM services s WHERE s.service_id = a.service_id) AS missing_service,
           NOT EXISTS (SELECT 1 FROM physicians p WHERE p.physician_id = a.physician_id) AS missing_physician,
           NOT EXISTS (SELECT 1 FROM rooms r WHERE r.room_id = a.admission_room_id) AS missing_room,
           EXISTS (SELECT 1 FROM rooms r WHERE r.room_id = a.admission_room_id
                   AND NOT EXISTS (SELECT 1 FROM units u WHERE u.unit_id = r.unit_id)) AS missing_unit
    FROM a
)
SELECT * FROM f WHERE missing_patient OR missing_service OR missing_physician OR missing_room OR missing_unit
