-- Discharges per hour of the day in 2024, all 24 hours present.
WITH d AS (
    SELECT DISTINCT admission_id, discharge_date, discharge_time FROM admissions
    WHERE discharge_date IS NOT NULL AND discharge_date <> TIMESTAMP '1753-01-01 00:00:00'
      AND CAST(discharge_date AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
      AND discharge_time IS NOT NULL
),
h AS (SELECT CAST(floor((CASE WHEN trim(discharge_time) = '' THEN 0 WHEN regexp_full_match(trim(discharge_time), '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN CAST(split_part(trim(discharge_time), ':', 1) AS INTEGER) * 3600 + CAST(split_part(trim(discharge_time), ':', 2) AS INTEGER) * 60 + CAST(split_part(trim(discharge_time), ':', 3) AS INTEGER) END) / 3600) AS INTEGER) AS hour FROM d),
c AS (SELECT hour, count(*) AS n FROM h WHERE hour IS NOT NULL GROUP BY hour),
allh AS (SELECT CAST(x AS INTEGER) AS hour FROM range(24) t(x)),
j AS (SELECT allh.hour, CAST(coalesce(c.n, 0) AS BIGINT) AS discharges FROM allh LEFT JOIN c ON c.hour = allh.hour)
SELECT hour, discharges,
       CASE WHEN sum(discharges) OVER () > 0 THEN CAST(discharges AS DOUBLE) / sum(discharges) OVER () ELSE 0.0 END AS share
FROM j
