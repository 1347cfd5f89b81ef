-- Pairs of admissions in the same room and bed at overlapping times within April 2024
-- (2024-04-01 00:00 up to 2024-05-01 00:00), by direct comparison of every two stays.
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
),
segh AS (
    SELECT admission_id, room_id, bed,
           (transfer_date + to_seconds((CASE WHEN trim(transfer_time) = '' THEN 0 WHEN regexp_full_match(trim(transfer_time), '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN CAST(split_part(trim(transfer_time), ':', 1) AS INTEGER) * 3600 + CAST(split_part(trim(transfer_time), ':', 2) AS INTEGER) * 60 + CAST(split_part(trim(transfer_time), ':', 3) AS INTEGER) END))) AS start_ts,
           CASE WHEN exit_date = TIMESTAMP '1753-01-01 00:00:00' THEN NULL ELSE (exit_date + to_seconds((CASE WHEN trim(exit_time) = '' THEN 0 WHEN regexp_full_match(trim(exit_time), '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN CAST(split_part(trim(exit_time), ':', 1) AS INTEGER) * 3600 + CAST(split_part(trim(exit_time), ':', 2) AS INTEGER) * 60 + CAST(split_part(trim(exit_time), ':', 3) AS INTEGER) END))) END AS end_ts,
           coalesce(exit_date = TIMESTAMP '1753-01-01 00:00:00', false) AS is_open
    FROM seg
),
segh2 AS (
    SELECT *, CAST(date_diff('day', CAST(start_ts AS DATE), CAST(end_ts AS DATE)) * 24 + hour(end_ts) - hour(start_ts) AS BIGINT) AS hours FROM segh
),
s AS (
    SELECT admission_id, room_id, upper(trim(bed)) AS bed, start_ts, end_ts, is_open FROM segh2
    WHERE start_ts IS NOT NULL AND bed IS NOT NULL AND (is_open OR end_ts IS NOT NULL)
)
SELECT x.room_id, x.bed, x.admission_id AS admission_a, y.admission_id AS admission_b,
       min(greatest(x.start_ts, y.start_ts, TIMESTAMP '2024-04-01 00:00:00')) AS overlap_start
FROM s x JOIN s y ON x.room_id = y.room_id AND x.bed = y.bed AND x.admission_id < y.admission_id
WHERE (x.is_open OR x.end_ts > y.start_ts) AND (y.is_open OR y.end_ts > x.start_ts)
  AND greatest(x.start_ts, y.start_ts) < TIMESTAMP '2024-05-01 00:00:00'
  AND (x.is_open OR x.end_ts > TIMESTAMP '2024-04-01 00:00:00')
  AND (y.is_open OR y.end_ts > TIMESTAMP '2024-04-01 00:00:00')
GROUP BY 1, 2, 3, 4
