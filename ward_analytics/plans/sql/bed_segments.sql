-- Each bed entry ending at the admission's next entry or at its discharge.
WITH nx AS (
    SELECT admission_id, transfer_date, transfer_time, room_id, bed,
           lead(transfer_date) OVER w AS next_date,
           lead(transfer_time) OVER w AS next_time
    FROM transfers
    WINDOW w AS (PARTITION BY admission_id
                 ORDER BY transfer_date ASC NULLS FIRST, transfer_time ASC NULLS FIRST,
                          room_id ASC NULLS FIRST, bed ASC NULLS FIRST)
),
seg AS (
    SELECT nx.admission_id, nx.transfer_date, nx.transfer_time, nx.room_id, nx.bed,
           coalesce(nx.next_date, a.discharge_date) AS exit_date,
           coalesce(nx.next_time, a.discharge_time) AS exit_time
    FROM nx LEFT JOIN admissions a ON a.admission_id = nx.admission_id
)
SELECT admission_id, transfer_date, transfer_time, room_id, bed, exit_date, exit_time FROM seg
