WITH mentions(cost_code, cost_project_name) AS (
    SELECT cost_project, cost_project_name FROM pur_lines
    UNION ALL SELECT cost_project, cost_project_name FROM grn_lines
    UNION ALL SELECT cost_centre_code, cost_name FROM issue_lines
)
SELECT DISTINCT ON (cost_code) *
FROM mentions
WHERE cost_code IS NOT NULL
ORDER BY cost_code,
    length(cost_project_name) DESC NULLS LAST,
    cost_project_name
