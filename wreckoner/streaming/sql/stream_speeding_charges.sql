SELECT DISTINCT crash_id, unit_nbr, prsn_nbr, charge, veh_make_id AS make, veh_color_id AS colour,
    veh_lic_state_id AS state
FROM ({{licensed_speeding_charges}}) LEFT JOIN units USING (crash_id, unit_nbr)
