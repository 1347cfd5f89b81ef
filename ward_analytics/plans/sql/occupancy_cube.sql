-- Bed hours with all subtotals: every clock hour of every stay is a row, and each subtotal counts for itself.
WITH adm AS (SELECT DISTINCT ON (admission_id) * FROM admissions),
nx AS (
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
    FROM nx LEFT JOIN adm a ON a.admission_id = nx.admission_id
),
segh AS (
    SELECT admission_id, room_id, bed,
           (transfer_date + to_seconds((CASE WHEN trim(transfer_time) = '' THEN 0 WHEN regexp_full_match(trim(transfer_time), '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN CAST(split_part(trim(transfer_time), ':', 1) AS INTEGER) * 3600 + CAST(split_part(trim(transfer_time), ':', 2) AS INTEGER) * 60 + CAST(split_part(trim(transfer_time), ':', 3) AS INTEGER) END))) AS start_ts,
           CASE WHEN exit_date = TIMESTAMP '1753-01-01 00:00:00' THEN NULL ELSE (exit_date + to_seconds((CASE WHEN trim(exit_time) = '' THEN 0 WHEN regexp_full_match(trim(exit_time), '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN CAST(split_part(trim(exit_time), ':', 1) AS INTEGER) * 3600 + CAST(split_part(trim(exit_time), ':', 2) AS INTEGER) * 60 + CAST(split_part(trim(exit_time), ':', 3) AS INTEGER) END))) END AS end_ts,
           coalesce(exit_date = TIMESTAMP '1753-01-01 00:00:00', false) AS is_open
    FROM seg
),
marks AS (
    SELECT s.admission_id, unnest(generate_series(
               date_trunc('hour', s.start_ts) + INTERVAL 1 HOUR,
               CASE WHEN s.is_open THEN TIMESTAMP '2025-01-01' ELSE s.end_ts END, INTERVAL 1 HOUR)) AS mark
    FROM segh s WHERE s.start_ts IS NOT NULL AND (s.is_open OR s.end_ts IS NOT NULL)
),
hours AS (
    SELECT r.unit_id, a.service_id, a.insurer_id, CAST(date_trunc('month', m.mark - INTERVAL 1 HOUR) AS DATE) AS month, a.admission_id
    FROM marks m JOIN adm a ON a.admission_id = m.admission_id LEFT JOIN rooms r ON r.room_id = a.admission_room_id
)
SELECT concat_ws(',', CASE WHEN grouping(unit_id) = 1 THEN 'unit_id' END, CASE WHEN grouping(service_id) = 1 THEN 'service_id' END,
                 CASE WHEN grouping(insurer_id) = 1 THEN 'insurer_id' END, CASE WHEN grouping(month) = 1 THEN 'month' END) AS totals,
       unit_id, service_id, insurer_id, month, count(*) AS hours, count(DISTINCT admission_id) AS admissions
FROM hours
GROUP BY CUBE (unit_id, service_id, insurer_id, month)
HAVING count(*) > 0
