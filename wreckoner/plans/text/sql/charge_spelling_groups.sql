-- Two forms are one edit apart if they are equal with one place blanked out. A lower-case letter
-- marks the blank, because no form holds one.
WITH RECURSIVE wordings AS (
    SELECT charge, count(*) AS row_count,
        trim(regexp_replace(regexp_replace(
            translate(charge, {{lower_and_upper_letters}}), '[0-9]+', '#', 'g'
        ), ' +', ' ', 'g'), ' ') AS form
    FROM charges
    WHERE charge IS NOT NULL
    GROUP BY charge
), forms AS (
    SELECT form, row_number() OVER (ORDER BY form) AS id FROM (SELECT DISTINCT form FROM wordings)
), blanked AS (
    SELECT id, md5(left(form, place) || 'x' || substr(form, place + unnest([1, 2]))) AS pattern
    FROM (SELECT *, unnest(generate_series(0, length(form))) AS place FROM forms)
), links AS (
    SELECT DISTINCT a.id, b.id AS neighbour
    FROM blanked AS a JOIN blanked AS b USING (pattern)
    WHERE a.id <> b.id
), reached AS (
    SELECT id, id AS origin FROM forms
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (id) WHERE origin < neighbour
)
SELECT charge,
    first_value(charge) OVER (PARTITION BY origin ORDER BY row_count DESC, charge) AS group_label,
    (sum(row_count) OVER (PARTITION BY origin))::BIGINT AS group_rows
FROM wordings
JOIN forms USING (form)
JOIN (SELECT id, min(origin) AS origin FROM reached GROUP BY id) USING (id)
