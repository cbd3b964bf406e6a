WITH patterns (pattern_name, pattern) AS (
    VALUES ('speeding', 'SPEED|SPD|TOO FAST'), ('clocked', '[0-9]+ IN A [0-9]+ ZONE'),
        ('drink', 'ALCOHOL|DRUNK|BREATH'), ('give_way', '^DID NOT GIVE WAY')
)
SELECT pattern_name, count(charge) AS row_count,
    (SELECT count(*) FROM charges) - count(charge) AS unmatched_count,
    count(DISTINCT crash_id) AS crash_count,
    count(*) FILTER (contains(charge, 'SPEED')) AS literal_count
FROM patterns LEFT JOIN charges ON regexp_matches(charge, pattern)
GROUP BY pattern_name
