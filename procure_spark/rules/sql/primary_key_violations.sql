WITH holders AS (
    SELECT TRY_CAST(regexp_extract(id, '^ *[+-]?\d+ *$') AS BIGINT) AS id, intake_id FROM grn_intake
    UNION ALL SELECT id, NULL FROM grn_lines
)
SELECT id, if(id IS NULL, 'missing', 'repeated') AS rule, count(*) - count(intake_id) AS table_rows,
    count(intake_id) AS intake_rows, min(intake_id) AS first_intake_id
FROM holders GROUP BY id
HAVING id IS NULL OR count(*) > 1
