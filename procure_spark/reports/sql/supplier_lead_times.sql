WITH leads AS (
    SELECT o.supplier_code,
        CAST(CAST(min(r.grn_date) AS DATE) - CAST(o.order_date AS DATE) AS INTEGER) AS days
    FROM pur_lines AS o
    LEFT JOIN grn_lines AS r
        ON trim(o.order_number, ' ') = trim(r.purchase_order_number, ' ')
        AND trim(o.item_code, ' ') = trim(r.item_code, ' ')
    WHERE trim(o.order_number, ' ') <> '' AND trim(o.item_code, ' ') <> ''
        AND o.supplier_code IS NOT NULL AND o.order_date IS NOT NULL
    GROUP BY o.id, o.supplier_code, o.order_date
)
SELECT supplier_code, count(*) AS order_lines, count(days) AS received_lines,
    avg(days) AS mean_days,
    list(days ORDER BY days NULLS LAST)[(count(days) + 1) // 2] AS median_days,
    list(days ORDER BY days NULLS LAST)[(9 * count(days) + 9) // 10] AS p90_days
FROM leads GROUP BY ALL
