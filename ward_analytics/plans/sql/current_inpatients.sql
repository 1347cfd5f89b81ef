-- Open admissions with their latest bed, unit and patient name.
WITH op AS (SELECT DISTINCT admission_id, patient_id, admit_date FROM admissions WHERE discharge_date = TIMESTAMP '1753-01-01 00:00:00'),
last AS (
    SELECT admission_id, room_id, bed, (transfer_date + to_seconds((CASE WHEN trim(transfer_time) = '' THEN 0 WHEN regexp_full_match(trim(transfer_time), '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN CAST(split_part(trim(transfer_time), ':', 1) AS INTEGER) * 3600 + CAST(split_part(trim(transfer_time), ':', 2) AS INTEGER) * 60 + CAST(split_part(trim(transfer_time), ':', 3) AS INTEGER) END))) AS since FROM (
        SELECT *, row_number() OVER (PARTITION BY admission_id ORDER BY transfer_date DESC NULLS LAST,
               transfer_time DESC NULLS LAST, room_id DESC NULLS LAST, bed DESC NULLS LAST) AS k
        FROM transfers) WHERE k = 1
)
SELECT op.admission_id, last.room_id, last.bed, last.since, r.unit_id,
       trim(p.surname) || ', ' || trim(p.given_name) AS patient_name,
       CAST(date_diff('day', CAST(op.admit_date AS DATE), DATE '2025-01-01') AS INTEGER) AS days_in
FROM op LEFT JOIN last ON last.admission_id = op.admission_id
LEFT JOIN rooms r ON r.room_id = last.room_id
LEFT JOIN patients p ON p.patient_id = op.patient_id
