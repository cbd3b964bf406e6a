WITH keyed AS (
    FROM units WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL
), variety AS (
    UNPIVOT (
        SELECT crash_id, unit_nbr, count(DISTINCT [COLUMNS(* EXCLUDE (crash_id, unit_nbr))])
        FROM keyed
        GROUP BY crash_id, unit_nbr
    ) ON COLUMNS(* EXCLUDE (crash_id, unit_nbr)) INTO NAME column_name VALUE different_values
), differing AS (
    SELECT crash_id, unit_nbr, list(column_name ORDER BY column_name) AS differing_columns
    FROM variety
    WHERE different_values > 1
    GROUP BY ALL
)
SELECT crash_id, unit_nbr, count(*) AS row_count, count(DISTINCT keyed) AS version_count,
    differing_columns
FROM keyed JOIN differing USING (crash_id, unit_nbr)
GROUP BY ALL
