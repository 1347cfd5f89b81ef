-- Bed entries failing a rule, with the first rule they fail.
WITH c AS (
    SELECT t.*,
           CASE WHEN NOT EXISTS (SELECT 1 FROM admissions a WHERE a.admission_id = t.admission_id) THEN 'unknown_admission'
                WHEN NOT EXISTS (SELECT 1 FROM rooms r WHERE r.room_id = t.room_id) THEN 'unknown_room'
                WHEN t.transfer_time IS NULL OR NOT regexp_full_match(t.transfer_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN 'bad_time'
                WHEN t.bed IS NULL OR trim(t.bed) = '' THEN 'no_bed'
           END AS reason
    FROM transfers t
)
SELECT admission_id, transfer_date, transfer_time, room_id, bed, reason FROM c WHERE reason IS NOT NULL
