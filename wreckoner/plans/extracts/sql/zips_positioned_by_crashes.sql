SELECT *, row_number() OVER (ORDER BY crash_count DESC, zip) AS zip_position
FROM ({{crashes_per_zip}})
QUALIFY zip_position BETWEEN 5 AND 15
