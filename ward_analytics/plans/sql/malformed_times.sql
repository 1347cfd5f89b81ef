-- Time values that are not zero-padded HH:mm:ss, per table.
SELECT source, value, CAST(count(*) AS BIGINT) AS rows FROM (
    SELECT 'admissions' AS source, discharge_time AS value FROM admissions
    UNION ALL SELECT 'transfers', transfer_time FROM transfers
) v
WHERE value IS NOT NULL AND NOT regexp_full_match(value, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
GROUP BY source, value
