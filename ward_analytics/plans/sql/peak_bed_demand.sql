-- Patients per unit in every span between two changes or month starts, summed per month.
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
b AS (SELECT DISTINCT admission_id, unit_id, s, e FROM stay JOIN rooms USING (room_id)),
months AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH)) AS TIMESTAMP) AS t),
p AS (
    SELECT unit_id, s AS t FROM b UNION SELECT unit_id, e FROM b
    UNION SELECT u.unit_id, t FROM (SELECT DISTINCT unit_id FROM b) u, months
),
span AS (SELECT unit_id, t, lead(t) OVER (PARTITION BY unit_id ORDER BY t) AS u FROM p),
n AS (
    SELECT span.unit_id, t, date_diff('second', t, u) AS secs, count(DISTINCT admission_id) AS n, date_trunc('month', t) AS month
    FROM span LEFT JOIN b ON b.unit_id = span.unit_id AND b.s <= t AND b.e > t
    WHERE t >= DATE '2023-01-01' AND t < DATE '2025-01-01'
    GROUP BY ALL
),
cap AS (SELECT *, CASE unit_id WHEN 20 THEN 14 WHEN 30 THEN 2 WHEN 50 THEN 12 WHEN 51 THEN 14 WHEN 53 THEN 17 WHEN 60 THEN 12
                              WHEN 70 THEN 8 WHEN 90 THEN 6 WHEN 150 THEN 7 WHEN 180 THEN 6 WHEN 190 THEN 10 ELSE 100 END AS beds FROM n),
lev AS (
    SELECT a.month, a.unit_id, a.n
    FROM (SELECT DISTINCT month, unit_id, n FROM n UNION SELECT month, unit_id, 0 FROM n) a
    JOIN n ON n.month = a.month AND n.unit_id = a.unit_id
    GROUP BY ALL HAVING sum(CASE WHEN n.n <= a.n THEN secs ELSE 0 END) * 100 >= 95 * sum(secs)
),
enough AS (SELECT month, unit_id, min(n) AS beds_95 FROM lev GROUP BY ALL)
SELECT CAST(cap.month AS DATE) AS month, cap.unit_id, max(n) AS peak, arg_min(t, (-n, t)) AS peak_at, any_value(beds_95) AS beds_95,
       CAST(any_value(beds) AS INTEGER) AS beds, sum(CASE WHEN n > beds THEN secs ELSE 0 END) / 3600.0::DOUBLE AS over_hours
FROM cap JOIN enough ON enough.month = cap.month AND enough.unit_id = cap.unit_id
GROUP BY cap.month, cap.unit_id HAVING max(n) > 0
