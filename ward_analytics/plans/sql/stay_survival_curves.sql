-- Kaplan-Meier estimate: every day's row counts those at risk for itself.
WITH stays AS (
    SELECT upper(trim(current_icd10, ' ')) AS diagnosis, discharge_date = TIMESTAMP '1753-01-01' AS is_open,
           date_diff('day', CAST(admit_date AS DATE),
                     CASE WHEN discharge_date = TIMESTAMP '1753-01-01' THEN DATE '2025-01-01' ELSE CAST(discharge_date AS DATE) END) AS lasted
    FROM (SELECT DISTINCT ON (admission_id) * FROM admissions)
    WHERE discharge_date IS NOT NULL
),
ends AS (SELECT diagnosis, lasted AS day, count(*) AS discharges FROM stays WHERE NOT is_open AND lasted >= 0 GROUP BY 1, 2),
risk AS (
    SELECT e.diagnosis, e.day, e.discharges, count(*) AS at_risk
    FROM ends e JOIN stays s ON s.diagnosis IS NOT DISTINCT FROM e.diagnosis AND s.lasted >= e.day
    GROUP BY 1, 2, 3
)
SELECT diagnosis, CAST(day AS INTEGER) AS day, at_risk, discharges,
       product(1 - discharges / at_risk) OVER (PARTITION BY diagnosis ORDER BY day) AS survival
FROM risk
