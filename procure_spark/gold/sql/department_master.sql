WITH mentions(department_code, department_name) AS (
    SELECT department, department_name FROM pur_lines
    UNION ALL SELECT department, department_name FROM grn_lines
    UNION ALL SELECT department_code, department_name FROM issue_lines
)
SELECT DISTINCT ON (department_code) *
FROM mentions
WHERE department_code IS NOT NULL
ORDER BY department_code,
    length(department_name) DESC NULLS LAST,
    department_name
