-- Admissions begun in May 2024 per admission-room unit and insurer name, with shares.
WITH k AS (
    SELECT r.unit_id, rtrim(i.insurer_name) AS insurer_name
    FROM admissions a JOIN insurers i ON i.insurer_id = a.insurer_id
    LEFT JOIN rooms r ON r.room_id = a.admission_room_id
    WHERE a.admit_date >= TIMESTAMP '2024-05-01 00:00:00' AND a.admit_date <= TIMESTAMP '2024-05-31 00:00:00'
),
agg AS (SELECT unit_id, insurer_name, CAST(count(*) AS BIGINT) AS admissions FROM k GROUP BY unit_id, insurer_name)
SELECT unit_id, insurer_name, admissions, CAST(admissions AS DOUBLE) / sum(admissions) OVER (PARTITION BY unit_id) AS share FROM agg
