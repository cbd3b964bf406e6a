WITH complete_units AS (
    SELECT *
    FROM (
        SELECT DISTINCT crash_id, unit_nbr, veh_color_id, veh_lic_state_id, veh_make_id
        FROM ({{units_without_tokens}})
    )
    WHERE COLUMNS(*) IS NOT NULL
), pairs AS (
    SELECT *
    FROM (SELECT DISTINCT crash_id, unit_nbr, prsn_nbr, charge FROM charges)
    JOIN complete_units USING (crash_id, unit_nbr)
    WHERE prsn_nbr IS NOT NULL AND charge NOT IN {{missing_tokens}}
), top_states AS (
    SELECT veh_lic_state_id FROM pairs GROUP BY 1 QUALIFY rank() OVER (ORDER BY count(*) DESC) <= 25
), top_colours AS (
    SELECT veh_color_id FROM complete_units
    GROUP BY 1 QUALIFY rank() OVER (ORDER BY count(*) DESC) <= 10
)
SELECT veh_make_id AS make, count(DISTINCT (crash_id, unit_nbr)) AS vehicle_count
FROM pairs
JOIN ({{licensed_speeding_charges}}) USING (crash_id, unit_nbr, prsn_nbr, charge)
JOIN top_states USING (veh_lic_state_id)
JOIN top_colours USING (veh_color_id)
GROUP BY make
QUALIFY rank() OVER (ORDER BY vehicle_count DESC) <= 10
