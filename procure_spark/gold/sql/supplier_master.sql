WITH mentions(supplier_code, supplier_name) AS (
    SELECT supplier_code, supplier_name FROM pur_lines
    UNION ALL SELECT supplier_code, supplier_name FROM grn_lines
)
SELECT DISTINCT ON (supplier_code) *
FROM mentions
WHERE supplier_code IS NOT NULL
ORDER BY supplier_code,
    length(supplier_name) DESC NULLS LAST,
    supplier_name
