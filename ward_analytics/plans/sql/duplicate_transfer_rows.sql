-- Bed entries stored two or more times.
SELECT admission_id, transfer_date, transfer_time, room_id, bed, CAST(count(*) AS BIGINT) AS copies
FROM transfers GROUP BY ALL HAVING count(*) >= 2
