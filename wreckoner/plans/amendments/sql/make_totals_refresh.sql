WITH totals AS (
    SELECT amended, veh_make_id AS make, sum(coalesce(tot_injry_cnt, 0))::BIGINT AS injuries
    FROM (SELECT *, false AS amended FROM units UNION ALL SELECT *, true FROM ({{units_upsert}}))
    WHERE death_cnt > 0
    GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY amended ORDER BY injuries DESC) AS place FROM totals
)
SELECT make,
    max(injuries) FILTER (NOT amended) AS injuries_before,
    max(injuries) FILTER (amended) AS injuries_after,
    max(place) FILTER (NOT amended) AS rank_before,
    max(place) FILTER (amended) AS rank_after
FROM ranked
GROUP BY make
