-- Shared room time with patients of diagnosis A09, from every span between two changes of an admission's exposure.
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
src AS (SELECT DISTINCT admission_id FROM admissions WHERE upper(trim(current_icd10)) = 'A09'),
x AS (
    SELECT DISTINCT o.admission_id, o.room_id, greatest(o.s, i.s) AS s, least(o.e, i.e) AS e
    FROM stay o JOIN stay i ON i.room_id = o.room_id AND i.s < o.e AND o.s < i.e
    WHERE i.admission_id IN (FROM src) AND o.admission_id NOT IN (FROM src)
),
p AS (SELECT admission_id, s AS t FROM x UNION SELECT admission_id, e FROM x),
span AS (SELECT admission_id, t, lead(t) OVER (PARTITION BY admission_id ORDER BY t) AS u FROM p),
hit AS (SELECT admission_id, t, u FROM span WHERE EXISTS (FROM x WHERE x.admission_id = span.admission_id AND x.s <= t AND x.e > t)),
h AS (SELECT admission_id, min(t) AS first_exposed_at, sum(date_diff('second', t, u)) / 3600.0::DOUBLE AS exposed_hours FROM hit GROUP BY ALL)
SELECT h.*, (SELECT count(DISTINCT room_id) FROM x WHERE x.admission_id = h.admission_id) AS rooms FROM h
