-- Admissions, discharges and bed days per payer, counted month by month.
WITH i AS (
    SELECT *, CASE WHEN insurer_name IS NULL THEN '#' || insurer_id
                   ELSE '=' || strip_accents(replace(lower(nfc_normalize(rtrim(insurer_name, ' '))), 'ñ', 'n~')) END AS same
    FROM insurers
),
p AS (SELECT insurer_id, first_value(insurer_id) OVER w AS payer_id, rtrim(first_value(insurer_name) OVER w, ' ') AS payer_name
      FROM i WINDOW w AS (PARTITION BY same ORDER BY insurer_id)),
a AS (
    SELECT DISTINCT admission_id, insurer_id, CAST(admit_date AS DATE) AS d0,
           CASE WHEN discharge_date <> TIMESTAMP '1753-01-01' THEN CAST(discharge_date AS DATE) END AS d1,
           CASE WHEN discharge_date = TIMESTAMP '1753-01-01' THEN DATE '2025-01-01' ELSE CAST(discharge_date AS DATE) END AS d2
    FROM admissions
),
m AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month),
f AS (
    SELECT month, payer_id, payer_name,
           count(*) FILTER (date_trunc('month', d0) = month) AS admissions,
           count(*) FILTER (date_trunc('month', d1) = month) AS discharges,
           CAST(coalesce(sum(greatest(0, least(d2, CAST(month + INTERVAL 1 MONTH AS DATE)) - greatest(d0, month))) FILTER (d2 IS NOT NULL), 0) AS BIGINT) AS bed_days
    FROM m, a JOIN p USING (insurer_id) GROUP BY ALL
)
SELECT * FROM f WHERE admissions + discharges + bed_days > 0
