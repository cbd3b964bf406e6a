WITH RECURSIVE cases AS (
    SELECT row_number() OVER () AS case_id, * FROM (SELECT DISTINCT * FROM units)
), items AS MATERIALIZED (
    SELECT DISTINCT case_id, item[1] || '=' || item[2] AS item
    FROM (
        SELECT case_id, unnest([
            ['style', veh_body_styl_id], ['factor', contrib_factr_1_id],
            ['factor', contrib_factr_2_id], ['damage', veh_dmag_scl_1_id],
            ['cover', fin_resp_type_id],
            ['outcome', CASE WHEN death_cnt > 0 THEN 'fatal'
                WHEN tot_injry_cnt > 0 THEN 'injury' END]
        ]) AS item
        FROM cases
    )
    WHERE item[2] NOT IN ('NA', 'NONE')
), itemsets AS (
    SELECT case_id, [item] AS itemset FROM items
    UNION ALL
    SELECT case_id, list_append(itemset, item)
    FROM itemsets JOIN items USING (case_id)
    WHERE item > itemset[-1]
)
SELECT itemset, count(*) AS case_count, count(*) / (SELECT count(*) FROM cases) AS support
FROM itemsets
GROUP BY itemset
HAVING 200 * count(*) >= (SELECT count(*) FROM cases)
