-- Occupancy figures of every unit in April 2024, each against its own beds.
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
rep AS (
    SELECT sv.service_name, ph.physician_name, r.unit_id, u.unit_name, r.room_name,
           trim(p.surname) || ', ' || trim(p.given_name) AS patient_name,
           a.admission_id, a.admission_no, a.insurer_id, a.current_icd10,
           c.room_id, c.bed, c.start_date, c.start_time, c.end_date, c.end_time, c.hours
    FROM clipped c
    JOIN admissions a ON a.admission_id = c.admission_id
    JOIN patients p ON p.patient_id = a.patient_id
    JOIN services sv ON sv.service_id = a.service_id
    JOIN physicians ph ON ph.physician_id = a.physician_id
    JOIN rooms r ON r.room_id = a.admission_room_id
    JOIN units u ON u.unit_id = r.unit_id
),
full_rep AS (
    SELECT rep.*, sm.opening_icd10, sm.opening_icd10_desc
    FROM rep LEFT JOIN summaries sm ON sm.admission_id = rep.admission_id
),
agg AS (
    SELECT unit_id, unit_name, CAST(count(*) AS BIGINT) AS report_rows,
           CAST(sum(CASE WHEN end_date = TIMESTAMP '1753-01-01 00:00:00' THEN 0 ELSE hours END) AS BIGINT) AS total_hours
    FROM full_rep GROUP BY unit_id, unit_name
),
withbeds AS (
    SELECT *, CAST(CASE unit_id WHEN 20 THEN 14 WHEN 30 THEN 2 WHEN 50 THEN 12 WHEN 51 THEN 14 WHEN 53 THEN 17 WHEN 60 THEN 12 WHEN 70 THEN 8 WHEN 90 THEN 6 WHEN 150 THEN 7 WHEN 180 THEN 6 WHEN 190 THEN 10 ELSE 100 END AS INTEGER) AS beds FROM agg
)
SELECT unit_id, unit_name, report_rows, total_hours, beds, CAST(beds * 720 AS BIGINT) AS available_hours,
       CASE WHEN (beds * 720) <> 0 AND (total_hours) IS NOT NULL THEN CAST(CAST(sign(total_hours) * ((abs(total_hours) * 20000 + (beds * 720)) // (2 * (beds * 720))) AS DECIMAL(38,0)) / 100 AS DECIMAL(10,2)) END AS occupancy_pct
FROM withbeds
