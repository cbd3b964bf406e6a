WITH joins (left_table, right_table) AS (
    VALUES ('damages', 'units'), ('persons', 'units'), ('charges', 'units'), ('charges', 'persons')
), matched (left_table, right_table, l, r) AS (
    SELECT 'damages', 'units', l, r
    FROM (SELECT crash_id, count(*) AS l FROM damages GROUP BY ALL)
    NATURAL JOIN (SELECT crash_id, count(*) AS r FROM units GROUP BY ALL)
    UNION ALL
    SELECT 'persons', 'units', l, r
    FROM (SELECT crash_id, unit_nbr, count(*) AS l FROM persons GROUP BY ALL)
    NATURAL JOIN (SELECT crash_id, unit_nbr, count(*) AS r FROM units GROUP BY ALL)
    UNION ALL
    SELECT 'charges', 'units', l, r
    FROM (SELECT crash_id, unit_nbr, count(*) AS l FROM charges GROUP BY ALL)
    NATURAL JOIN (SELECT crash_id, unit_nbr, count(*) AS r FROM units GROUP BY ALL)
    UNION ALL
    SELECT 'charges', 'persons', l, r
    FROM (SELECT crash_id, unit_nbr, prsn_nbr, count(*) AS l FROM charges GROUP BY ALL)
    NATURAL JOIN (SELECT crash_id, unit_nbr, prsn_nbr, count(*) AS r FROM persons GROUP BY ALL)
)
SELECT left_table, right_table, count(l) AS matched_keys,
    coalesce(sum(l * r), 0)::BIGINT AS joined_rows, coalesce(max(l * r), 0) AS max_key_rows,
    count(*) FILTER (l > 1 AND r > 1) AS many_to_many_keys
FROM joins LEFT JOIN matched USING (left_table, right_table)
GROUP BY ALL
