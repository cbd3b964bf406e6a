SELECT drvr_zip AS zip, count(DISTINCT crash_id) AS crash_count
FROM persons
WHERE drvr_zip IS NOT NULL
GROUP BY zip
