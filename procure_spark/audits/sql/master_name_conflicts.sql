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
), counted AS (
    SELECT *, count(*) AS n FROM mentions WHERE code IS NOT NULL AND name IS NOT NULL GROUP BY ALL
)
SELECT master, code, count(*) AS name_count, CAST(sum(n) AS BIGINT) AS line_count,
    first(name ORDER BY length(name) DESC, name) AS longest_name,
    first(n ORDER BY length(name) DESC, name) AS longest_lines,
    first(name ORDER BY n DESC, name) AS commonest_name, max(n) AS commonest_lines
FROM counted GROUP BY ALL
HAVING count(*) > 1
