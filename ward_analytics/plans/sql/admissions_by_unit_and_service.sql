-- Admissions begun in May 2024 per admission-room unit and service.
SELECT r.unit_id, u.unit_name, a.service_id, s.service_name, CAST(count(*) AS BIGINT) AS admissions
FROM admissions a JOIN rooms r ON r.room_id = a.admission_room_id
JOIN units u ON u.unit_id = r.unit_id JOIN services s ON s.service_id = a.service_id
WHERE a.admit_date >= TIMESTAMP '2024-05-01 00:00:00' AND a.admit_date <= TIMESTAMP '2024-05-31 00:00:00'
GROUP BY r.unit_id, u.unit_name, a.service_id, s.service_name
