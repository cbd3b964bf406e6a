SELECT *
FROM unit_amendments
WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY crash_id, unit_nbr ORDER BY filed_ts DESC, amendment_id DESC
) = 1
