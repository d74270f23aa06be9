WITH cells AS (
    SELECT intake_id, column_name, text,
        CASE WHEN column_name = 'id' THEN 'bigint'
            WHEN column_name IN ('grn_date', 'last_updated') THEN 'timestamp'
            ELSE 'length' END AS rule,
        TRY_CAST(regexp_extract(text, '^ *[+-]?\d+ *$') AS BIGINT) AS as_id,
        TRY_CAST(regexp_extract(text,
            '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?$'
        ) AS TIMESTAMP) AS as_time
    FROM (UNPIVOT grn_intake ON COLUMNS(* EXCLUDE (intake_id)) INTO NAME column_name VALUE text)
)
SELECT intake_id, column_name, rule, CAST(length(text) AS INTEGER) AS value_length
FROM cells
WHERE CASE rule WHEN 'bigint' THEN as_id IS NULL
    WHEN 'timestamp' THEN as_time IS NULL
    ELSE length(text) > 255 END
