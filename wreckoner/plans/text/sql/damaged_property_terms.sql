WITH terms AS (
    SELECT DISTINCT crash_id, damaged_property,
        translate(unnest(regexp_extract_all(damaged_property, '\pL+')), {{lower_and_upper_letters}})
            AS term
    FROM damages
    WHERE crash_id IS NOT NULL
)
SELECT term, count(*) AS note_count, count(DISTINCT crash_id) AS crash_count,
    count(DISTINCT crash_id)
        FILTER (crash_id IN (SELECT crash_id FROM units WHERE {{alcohol_is_factor}}))
        AS alcohol_crash_count
FROM terms
GROUP BY term
