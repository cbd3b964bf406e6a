WITH tidied AS (
    SELECT crash_id, unit_nbr, death_cnt, tot_injry_cnt, veh_mod_year, crash_ts, filed_ts,
        CASE WHEN COLUMNS('^(veh|contrib|fin).*_id$|^vin$') NOT IN {{missing_tokens}}
        THEN translate(
            trim(COLUMNS('^(veh|contrib|fin).*_id$|^vin$'), ' '),
            'abcdefghijklmnopqrstuvwxyz',
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        ) END
    FROM units
    WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL
), cleaned AS (
    FROM units WHERE false
    UNION ALL BY NAME
    SELECT crash_id, unit_nbr, death_cnt, tot_injry_cnt, veh_mod_year, crash_ts, filed_ts,
        CASE WHEN COLUMNS('^(veh|contrib|fin).*_id$|^vin$')
            NOT IN ('', 'NA', 'UNKNOWN', 'NOT REPORTED', 'INVALID VALUE')
        THEN COLUMNS('^(veh|contrib|fin).*_id$|^vin$') END
    FROM tidied
)
SELECT
    any_value(COLUMNS(*) ORDER BY filed_ts DESC NULLS LAST, COLUMNS(*) DESC),
    list_sort(list_distinct(list(veh_dmag_area_1_id) || list(veh_dmag_area_2_id))) AS damage_areas
FROM cleaned
GROUP BY cleaned.crash_id, cleaned.unit_nbr
