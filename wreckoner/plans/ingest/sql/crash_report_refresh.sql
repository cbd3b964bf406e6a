WITH {{delivered_tables}},
earlier AS ({{crash_report}}),
merged_units AS (FROM units UNION ALL (FROM delivered_units EXCEPT FROM units)),
merged_persons AS (FROM persons UNION ALL (FROM delivered_persons EXCEPT FROM persons)),
merged_charges AS (FROM charges UNION ALL (FROM delivered_charges EXCEPT FROM charges)),
merged_damages AS (FROM damages UNION ALL (FROM delivered_damages EXCEPT FROM damages)),
amended_units AS (WITH units AS (FROM merged_units) FROM ({{units_upsert}})),
later AS (
    WITH units AS (FROM amended_units),
    persons AS (FROM merged_persons),
    charges AS (FROM merged_charges),
    damages AS (FROM merged_damages)
    FROM ({{crash_report}})
)
SELECT coalesce(earlier.analysis, later.analysis) AS analysis,
    coalesce(earlier.item, later.item) AS item,
    CASE
        WHEN earlier.analysis IS NULL THEN 'entered'
        WHEN later.analysis IS NULL THEN 'left'
        WHEN earlier.detail IS NOT DISTINCT FROM later.detail
            AND earlier.measure IS NOT DISTINCT FROM later.measure THEN 'same'
        ELSE 'changed'
    END AS status,
    earlier.detail AS detail_before, earlier.measure AS measure_before,
    later.detail AS detail_after, later.measure AS measure_after
FROM earlier FULL JOIN later
    ON earlier.analysis = later.analysis AND earlier.item IS NOT DISTINCT FROM later.item
