-- Stretches when a bed is recorded for several admissions, from every span between two changes.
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
stay AS (
    SELECT DISTINCT admission_id, room_id, bed, start_ts AS s,
           CASE WHEN is_open THEN TIMESTAMP '2025-01-01 00:00:00' ELSE end_ts END AS e
    FROM segh
    WHERE start_ts < CASE WHEN is_open THEN TIMESTAMP '2025-01-01 00:00:00' ELSE end_ts END
),
b AS (SELECT DISTINCT admission_id, room_id, upper(trim(bed)) AS bed, s, e FROM stay WHERE bed IS NOT NULL),
p AS (SELECT room_id, bed, s AS t FROM b UNION SELECT room_id, bed, e FROM b),
span AS (SELECT room_id, bed, t, lead(t) OVER (PARTITION BY room_id, bed ORDER BY t) AS u FROM p),
n AS (
    SELECT span.room_id, span.bed, t, u, count(DISTINCT admission_id) AS n
    FROM span JOIN b ON b.room_id = span.room_id AND b.bed = span.bed AND b.s <= t AND b.e > t
    GROUP BY ALL HAVING count(DISTINCT admission_id) > 1
),
m AS (SELECT *, lag(u) OVER (PARTITION BY room_id, bed ORDER BY t) IS DISTINCT FROM t AS fresh FROM n),
g AS (SELECT *, sum(fresh::INT) OVER (PARTITION BY room_id, bed ORDER BY t) AS k FROM m),
r AS (SELECT room_id, bed, k, min(t) AS from_ts, max(u) AS to_ts, max(n) AS peak FROM g GROUP BY ALL)
SELECT r.room_id, r.bed, from_ts, to_ts, peak, count(DISTINCT admission_id) AS admissions
FROM r JOIN b ON b.room_id = r.room_id AND b.bed = r.bed AND b.s < to_ts AND b.e > from_ts
GROUP BY ALL
