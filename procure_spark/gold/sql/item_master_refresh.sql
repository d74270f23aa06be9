WITH mentions AS (
    SELECT item_category_code, item_category_name, item_code, item_name, landed_at FROM pur_exports
    UNION ALL
    SELECT item_ctag_code, item_ctag_name, item_code, item_name, landed_at FROM grn_exports
    UNION ALL
    SELECT item_category_code, item_category_name, item_code, item_name, landed_at
    FROM issue_exports
), spellings AS (
    SELECT item_category_code, item_category_name, item_code, item_name,
        min(landed_at) < '2025-01-01' AS was_stored
    FROM mentions
    WHERE item_category_code IS NOT NULL AND item_code IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (was_stored),
    CASE WHEN was_stored THEN 'same'
        WHEN bool_or(was_stored) OVER (PARTITION BY item_category_code, item_code) THEN 'renamed'
        ELSE 'new' END AS change
FROM spellings
QUALIFY row_number() OVER (
    PARTITION BY item_category_code, item_code
    ORDER BY length(item_category_name) DESC NULLS LAST, length(item_name) DESC NULLS LAST,
        item_category_name, item_name
) = 1
