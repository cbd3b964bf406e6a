SELECT DISTINCT ON (crash_id, unit_nbr, prsn_nbr) *
FROM persons
ORDER BY ALL DESC NULLS LAST
