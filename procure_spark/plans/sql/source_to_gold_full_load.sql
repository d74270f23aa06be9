WITH lines AS (
    SELECT * FROM (
        SELECT id, last_updated, supplier_code, supplier_name, department, department_name,
            cost_project, cost_project_name, item_category_code, item_category_name, item_code,
            item_name
        FROM pur_lines
        UNION ALL
        SELECT id, last_updated, supplier_code, supplier_name, department, department_name,
            cost_project, cost_project_name, item_ctag_code, item_ctag_name, item_code, item_name
        FROM grn_lines
        UNION ALL
        SELECT id, last_updated, NULL, NULL, department_code, department_name, cost_centre_code,
            cost_name, item_category_code, item_category_name, item_code, item_name
        FROM issue_lines
    )
    WHERE last_updated > '1970-01-01' OR (last_updated = '1970-01-01' AND id > 0)
), mentions(master, category_code, code, category_name, name) AS (
    SELECT 'item', item_category_code, item_code, item_category_name, item_name FROM lines
    UNION ALL SELECT 'supplier', '', supplier_code, NULL, supplier_name FROM lines
    UNION ALL SELECT 'department', '', department, NULL, department_name FROM lines
    UNION ALL SELECT 'cost', '', cost_project, NULL, cost_project_name FROM lines
)
SELECT * FROM mentions
WHERE category_code IS NOT NULL AND code IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY master, category_code, code
    ORDER BY length(category_name) DESC NULLS LAST, length(name) DESC NULLS LAST,
        category_name, name
) = 1
