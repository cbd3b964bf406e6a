SELECT charges.*
FROM charges JOIN persons USING (crash_id, unit_nbr, prsn_nbr)
WHERE contains(charge, 'SPEED') AND drvr_lic_type_id IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
