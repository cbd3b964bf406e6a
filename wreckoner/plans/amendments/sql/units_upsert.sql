SELECT * FROM units ANTI JOIN unit_amendments USING (crash_id, unit_nbr)
UNION ALL
SELECT * EXCLUDE (amendment_id, change_type)
FROM ({{latest_amendments}})
WHERE change_type <> 'DELETE'
