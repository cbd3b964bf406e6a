WITH ended AS (
    SELECT *,
        lead(filed_ts) OVER (PARTITION BY crash_id, unit_nbr ORDER BY filed_ts, amendment_id)
            AS valid_to
    FROM (SELECT DISTINCT * FROM unit_amendments)
    WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL
)
SELECT amendment_id, crash_id, unit_nbr,
    row_number() OVER (PARTITION BY crash_id, unit_nbr ORDER BY filed_ts, amendment_id) AS version,
    filed_ts AS valid_from, valid_to, death_cnt, tot_injry_cnt
FROM ended
WHERE change_type <> 'DELETE'
