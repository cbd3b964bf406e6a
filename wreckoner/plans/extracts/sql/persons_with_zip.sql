SELECT crash_id, unit_nbr, prsn_nbr, drvr_zip FROM persons WHERE drvr_zip IS NOT NULL
