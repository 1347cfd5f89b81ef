-- Hours from the first (emergency observation) bed to the first bed in another unit.
WITH o AS (
    SELECT t.admission_id, t.room_id, (t.transfer_date + to_seconds((CASE WHEN trim(t.transfer_time) = '' THEN 0 WHEN regexp_full_match(trim(t.transfer_time), '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN CAST(split_part(trim(t.transfer_time), ':', 1) AS INTEGER) * 3600 + CAST(split_part(trim(t.transfer_time), ':', 2) AS INTEGER) * 60 + CAST(split_part(trim(t.transfer_time), ':', 3) AS INTEGER) END))) AS at_ts,
           coalesce(r.unit_id = 30, false) AS in_er,
           row_number() OVER (PARTITION BY t.admission_id ORDER BY t.transfer_date ASC NULLS FIRST,
                              t.transfer_time ASC NULLS FIRST, t.room_id ASC NULLS FIRST, t.bed ASC NULLS FIRST) AS pos
    FROM transfers t LEFT JOIN rooms r ON r.room_id = t.room_id
),
firsts AS (SELECT admission_id, at_ts AS er_entry FROM o WHERE pos = 1 AND in_er),
ward AS (
    SELECT o.admission_id, o.at_ts AS ward_entry FROM o
    JOIN (SELECT admission_id, min(pos) AS p FROM o WHERE NOT in_er GROUP BY admission_id) m
      ON m.admission_id = o.admission_id AND m.p = o.pos
)
SELECT f.admission_id, f.er_entry, w.ward_entry, CAST(date_diff('day', CAST(f.er_entry AS DATE), CAST(w.ward_entry AS DATE)) * 24 + hour(w.ward_entry) - hour(f.er_entry) AS BIGINT) AS wait_hours
FROM firsts f LEFT JOIN ward w ON w.admission_id = f.admission_id
