SELECT supplier_code,
    first(name ORDER BY length(name) DESC NULLS LAST, name) AS supplier_name,
    min(last_updated) AS first_seen, max(last_updated) AS last_seen
FROM (
    SELECT supplier_code, supplier_name AS name, last_updated FROM pur_exports
    UNION ALL SELECT supplier_code, supplier_name, last_updated FROM grn_exports
)
WHERE supplier_code IS NOT NULL
GROUP BY ALL
