WITH mentions(item_category_code, item_category_name, item_code, item_name) AS (
    SELECT item_category_code, item_category_name, item_code, item_name FROM pur_lines
    UNION ALL SELECT item_ctag_code, item_ctag_name, item_code, item_name FROM grn_lines
    UNION ALL SELECT item_category_code, item_category_name, item_code, item_name FROM issue_lines
)
SELECT DISTINCT ON (item_category_code, item_code) *
FROM mentions
WHERE item_category_code IS NOT NULL AND item_code IS NOT NULL
ORDER BY item_category_code, item_code,
    length(item_category_name) DESC NULLS LAST, length(item_name) DESC NULLS LAST,
    item_category_name, item_name
