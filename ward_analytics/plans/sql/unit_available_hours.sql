-- Beds and bed hours per unit for April 2024 (720 hours), plus unit 0 for the hospital.
WITH u AS (SELECT unit_id FROM units UNION ALL SELECT 0)
SELECT CAST(unit_id AS INTEGER) AS unit_id, CAST(CASE unit_id WHEN 20 THEN 14 WHEN 30 THEN 2 WHEN 50 THEN 12 WHEN 51 THEN 14 WHEN 53 THEN 17 WHEN 60 THEN 12 WHEN 70 THEN 8 WHEN 90 THEN 6 WHEN 150 THEN 7 WHEN 180 THEN 6 WHEN 190 THEN 10 ELSE 100 END AS INTEGER) AS beds,
       CAST(720 AS BIGINT) AS period_hours, CAST(CASE unit_id WHEN 20 THEN 14 WHEN 30 THEN 2 WHEN 50 THEN 12 WHEN 51 THEN 14 WHEN 53 THEN 17 WHEN 60 THEN 12 WHEN 70 THEN 8 WHEN 90 THEN 6 WHEN 150 THEN 7 WHEN 180 THEN 6 WHEN 190 THEN 10 ELSE 100 END * 720 AS BIGINT) AS available_hours
FROM u
