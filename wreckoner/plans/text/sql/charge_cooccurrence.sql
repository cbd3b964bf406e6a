WITH held AS (
    SELECT DISTINCT (crash_id, unit_nbr, prsn_nbr) AS person,
        translate(trim(charge, ' '), {{lower_and_upper_letters}}) AS wording
    FROM charges
    WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL AND prsn_nbr IS NOT NULL AND wording <> ''
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY wording) AS holders FROM held
)
SELECT a.wording AS charge_a, b.wording AS charge_b, count(*) AS person_count,
    count(*) * (SELECT count(DISTINCT person) FROM held) / (max(a.holders) * max(b.holders)) AS lift
FROM counted AS a JOIN counted AS b USING (person)
WHERE a.wording < b.wording
GROUP BY charge_a, charge_b
HAVING person_count >= 2
