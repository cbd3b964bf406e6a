SELECT drvr_zip AS zip, count(DISTINCT crash_id) AS crash_count
FROM persons JOIN units USING (crash_id, unit_nbr)
WHERE drvr_zip IS NOT NULL AND {{alcohol_is_factor}}
GROUP BY zip
