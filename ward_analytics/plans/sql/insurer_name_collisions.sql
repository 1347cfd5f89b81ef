-- Insurer codes whose names match up to case and spacing.
SELECT lower(regexp_replace(trim(insurer_name), ' {2,}', ' ', 'g')) AS normalized_name,
       list_sort(list(DISTINCT insurer_id)) AS insurer_ids,
       CAST(count(DISTINCT insurer_name) AS BIGINT) AS spellings
FROM insurers WHERE insurer_name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT insurer_id) >= 2
