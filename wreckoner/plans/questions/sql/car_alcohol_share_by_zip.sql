SELECT *, alcohol_crash_count / crash_count AS alcohol_share,
    rank() OVER (ORDER BY alcohol_crash_count DESC) AS alcohol_rank
FROM (
    SELECT drvr_zip[:5] AS zip, count(DISTINCT crash_id) AS crash_count,
        count(DISTINCT crash_id) FILTER ({{alcohol_is_factor}}) AS alcohol_crash_count
    FROM persons JOIN units USING (crash_id, unit_nbr)
    WHERE contains(veh_body_styl_id, 'CAR') AND regexp_full_match(drvr_zip, '[0-9]{5}(-[0-9]{4})?')
    GROUP BY zip
)
