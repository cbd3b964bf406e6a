SELECT DISTINCT crash_id, unit_nbr, upper(trim(drvr_lic_restric_id, ' ')) AS restriction,
    EXISTS (
        SELECT 1 FROM charges AS c WHERE c.crash_id = units.crash_id AND c.unit_nbr = units.unit_nbr
    ) AS charged
FROM units JOIN restrictions USING (crash_id, unit_nbr)
WHERE restriction = 'DAYLIGHT ONLY' AND hour(crash_ts) IN (22, 23, 0, 1, 2, 3, 4)
    OR restriction = 'BREATH LOCK' AND {{alcohol_is_factor}}
