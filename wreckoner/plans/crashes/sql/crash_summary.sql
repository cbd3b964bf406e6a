WITH crashes AS (
    SELECT crash_id FROM units UNION SELECT crash_id FROM persons
    UNION SELECT crash_id FROM charges UNION SELECT crash_id FROM damages
), from_units AS (
    SELECT crash_id, min(crash_ts) AS crash_ts, bool_or({{alcohol_is_factor}}) AS alcohol
    FROM units GROUP BY ALL
), from_vehicles AS (
    SELECT crash_id, count(*) AS vehicles, sum(deaths) AS deaths, sum(injuries) AS injuries
    FROM ({{casualties_per_vehicle}}) GROUP BY ALL
), from_persons AS (
    SELECT crash_id, count(DISTINCT (unit_nbr, prsn_nbr)) AS people
    FROM persons WHERE unit_nbr IS NOT NULL AND prsn_nbr IS NOT NULL GROUP BY ALL
), from_charges AS (
    SELECT crash_id, bool_or(contains(charge, 'SPEED')) AS speeding,
        count(DISTINCT (unit_nbr, prsn_nbr, charge))
            FILTER (unit_nbr IS NOT NULL AND prsn_nbr IS NOT NULL AND charge IS NOT NULL) AS charged
    FROM charges GROUP BY ALL
), from_damages AS (
    SELECT crash_id, bool_or(NOT contains(damaged_property, 'NONE')) AS loss
    FROM damages GROUP BY ALL
)
SELECT crash_id, crash_ts, coalesce(vehicles, 0) AS vehicle_count,
    coalesce(deaths, 0)::BIGINT AS deaths, coalesce(injuries, 0)::BIGINT AS injuries,
    coalesce(people, 0) AS person_count, coalesce(charged, 0) AS charge_count,
    alcohol IS TRUE AS alcohol, speeding IS TRUE AS speeding, loss IS TRUE AS property_loss
FROM crashes
LEFT JOIN from_units USING (crash_id)
LEFT JOIN from_vehicles USING (crash_id)
LEFT JOIN from_persons USING (crash_id)
LEFT JOIN from_charges USING (crash_id)
LEFT JOIN from_damages USING (crash_id)
WHERE crash_id IS NOT NULL
