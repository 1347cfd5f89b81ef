-- The bed-transfer log as stored.
SELECT admission_id, transfer_date, transfer_time, room_id, bed FROM transfers
