SELECT DISTINCT charges.*, veh_make_id, veh_color_id, veh_lic_state_id, drvr_lic_type_id, drvr_zip
FROM charges
JOIN units USING (crash_id, unit_nbr)
JOIN persons USING (crash_id, unit_nbr, prsn_nbr)
