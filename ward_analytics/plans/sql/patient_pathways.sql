-- Routes through units as text, with share and mean stay.
WITH e AS (
    SELECT t.*, coalesce(CAST(unit_id AS VARCHAR), '?') AS unit,
           row_number() OVER (PARTITION BY admission_id ORDER BY transfer_date NULLS FIRST, transfer_time NULLS FIRST, room_id NULLS FIRST, bed NULLS FIRST) AS k
    FROM transfers t LEFT JOIN rooms USING (room_id)
),
c AS (SELECT *, lag(unit) OVER (PARTITION BY admission_id ORDER BY k) IS DISTINCT FROM unit AS fresh FROM e),
r AS (SELECT admission_id, string_agg(unit, '>' ORDER BY k) AS pathway FROM c WHERE fresh GROUP BY ALL),
a AS (
    SELECT DISTINCT admission_id,
           CASE WHEN discharge_date <> TIMESTAMP '1753-01-01' THEN CAST(discharge_date AS DATE) - CAST(admit_date AS DATE) END AS los
    FROM admissions
)
SELECT pathway, count(*) AS admissions, count(*)::DOUBLE / sum(count(*)) OVER () AS share, avg(los) FILTER (los >= 0) AS avg_los_days
FROM r JOIN a USING (admission_id) GROUP BY pathway
