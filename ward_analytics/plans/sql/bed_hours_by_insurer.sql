-- Bed hours in April 2024 per insurer code of the admission.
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
clip AS (
    SELECT admission_id, room_id, bed,
           CASE WHEN transfer_date < TIMESTAMP '2024-04-01 00:00:00' THEN TIMESTAMP '2024-04-01 00:00:00' ELSE transfer_date END AS start_date,
           CASE WHEN transfer_date < TIMESTAMP '2024-04-01 00:00:00' THEN '00:00:00' ELSE transfer_time END AS start_time,
           CASE WHEN (exit_date = TIMESTAMP '1753-01-01 00:00:00' OR exit_date > TIMESTAMP '2024-04-30 00:00:00') THEN TIMESTAMP '2024-04-30 00:00:00' ELSE exit_date END AS end_date,
           CASE WHEN (exit_date = TIMESTAMP '1753-01-01 00:00:00' OR exit_date > TIMESTAMP '2024-04-30 00:00:00') THEN '23:59:59' ELSE exit_time END AS end_time
    FROM seg s
    WHERE transfer_date <= TIMESTAMP '2024-04-30 00:00:00' AND (exit_date >= TIMESTAMP '2024-04-01 00:00:00' OR exit_date = TIMESTAMP '1753-01-01 00:00:00')
),
clipped AS (
    SELECT *, CAST(date_diff('day', CAST((start_date + to_seconds((CASE WHEN trim(start_time) = '' THEN 0 WHEN regexp_full_match(trim(start_time), '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN CAST(split_part(trim(start_time), ':', 1) AS INTEGER) * 3600 + CAST(split_part(trim(start_time), ':', 2) AS INTEGER) * 60 + CAST(split_part(trim(start_time), ':', 3) AS INTEGER) END))) AS DATE), CAST((end_date + to_seconds((CASE WHEN trim(end_time) = '' THEN 0 WHEN regexp_full_match(trim(end_time), '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN CAST(split_part(trim(end_time), ':', 1) AS INTEGER) * 3600 + CAST(split_part(trim(end_time), ':', 2) AS INTEGER) * 60 + CAST(split_part(trim(end_time), ':', 3) AS INTEGER) END))) AS DATE)) * 24 + hour((end_date + to_seconds((CASE WHEN trim(end_time) = '' THEN 0 WHEN regexp_full_match(trim(end_time), '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN CAST(split_part(trim(end_time), ':', 1) AS INTEGER) * 3600 + CAST(split_part(trim(end_time), ':', 2) AS INTEGER) * 60 + CAST(split_part(trim(end_time), ':', 3) AS INTEGER) END)))) - hour((start_date + to_seconds((CASE WHEN trim(start_time) = '' THEN 0 WHEN regexp_full_match(trim(start_time), '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN CAST(split_part(trim(start_time), ':', 1) AS INTEGER) * 3600 + CAST(split_part(trim(start_time), ':', 2) AS INTEGER) * 60 + CAST(split_part(trim(start_time), ':', 3) AS INTEGER) END)))) AS BIGINT) AS hours
    FROM clip
),
ins AS (SELECT DISTINCT admission_id, insurer_id FROM admissions)
SELECT ins.insurer_id, i.insurer_name, CAST(count(*) AS BIGINT) AS segments, CAST(sum(c.hours) AS BIGINT) AS total_hours
FROM clipped c JOIN ins ON ins.admission_id = c.admission_id
LEFT JOIN insurers i ON i.insurer_id = ins.insurer_id
GROUP BY ins.insurer_id, i.insurer_name
