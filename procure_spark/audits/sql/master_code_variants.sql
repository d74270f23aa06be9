WITH mentions(master, code, name) AS (
    SELECT 'supplier', supplier_code, supplier_name FROM pur_lines
    UNION ALL SELECT 'supplier', supplier_code, supplier_name FROM grn_lines
    UNION ALL SELECT 'department', department, department_name FROM pur_lines
    UNION ALL SELECT 'department', department, department_name FROM grn_lines
    UNION ALL SELECT 'department', department_code, department_name FROM issue_lines
    UNION ALL SELECT 'cost', cost_project, cost_project_name FROM pur_lines
    UNION ALL SELECT 'cost', cost_project, cost_project_name FROM grn_lines
    UNION ALL SELECT 'cost', cost_centre_code, cost_name FROM issue_lines
    UNION ALL SELECT 'item', item_code, item_name FROM pur_lines
    UNION ALL SELECT 'item', item_code, item_name FROM grn_lines
    UNION ALL SELECT 'item', item_code, item_name FROM issue_lines
), spellings AS (
    SELECT master, code,
        translate(
            trim(code, ' ' || chr(9) || chr(160)),
            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        ) AS plain_code,
        count(*) AS line_count
    FROM mentions GROUP BY ALL
)
SELECT *,
    first(code) OVER (PARTITION BY master, plain_code ORDER BY line_count DESC, code) AS usual_code
FROM spellings WHERE plain_code <> ''
QUALIFY count(*) OVER (PARTITION BY master, plain_code) > 1
