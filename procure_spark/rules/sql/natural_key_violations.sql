WITH holders AS (
    SELECT
        TRY_CAST(regexp_extract(grn_date,
            '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?$'
        ) AS TIMESTAMP) AS grn_date,
        item_code, grn_number, purchase_order_number, department, cost_project, intake_id
    FROM grn_intake
    UNION ALL
    SELECT grn_date, item_code, grn_number, purchase_order_number, department, cost_project, NULL
    FROM grn_lines
)
SELECT * EXCLUDE (intake_id), count(*) - count(intake_id) AS table_rows,
    count(intake_id) AS intake_rows, min(intake_id) AS first_intake_id
FROM holders
WHERE COLUMNS(* EXCLUDE (intake_id)) IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1 AND count(intake_id) > 0
