WITH usable AS (
    SELECT id, trim(item_code, ' ') AS item, grn_date,
        TRY_CAST(regexp_extract(rate, '^ *-?\d{1,12}(\.\d{1,4})? *$') AS DECIMAL(19, 4)) AS price,
        TRY_CAST(regexp_extract(exchange_rate, '^ *-?\d{1,12}(\.\d{1,4})? *$') AS DECIMAL(19, 4))
            AS fx
    FROM grn_lines WHERE item <> '' AND grn_date IS NOT NULL AND price > 0 AND fx > 0
    QUALIFY id = max(id) OVER (PARTITION BY item, grn_date)
)
SELECT i.id AS issue_id, r.id AS grn_id, r.grn_date, price * fx AS home_rate
FROM issue_lines AS i
ASOF LEFT JOIN usable AS r ON trim(i.item_code, ' ') = r.item AND i.issue_date >= r.grn_date
