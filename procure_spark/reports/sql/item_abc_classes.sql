WITH lines AS (
    SELECT trim(item_code, ' ') AS item_code,
        TRY_CAST(regexp_extract(value, '^ *-?\d{1,12}(\.\d{1,4})? *$') AS DECIMAL(19, 4)) AS amount
    FROM issue_lines
), items AS (
    SELECT item_code, sum(amount) AS issued_value FROM lines WHERE item_code <> '' GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER ranking AS position, sum(issued_value) OVER ranking AS through,
        sum(issued_value) OVER () AS whole
    FROM items WHERE issued_value > 0
    WINDOW ranking AS (ORDER BY issued_value DESC, item_code)
)
SELECT item_code, issued_value, position, CAST(through AS DOUBLE) / whole AS cumulative_share,
    CASE WHEN 100 * (through - issued_value) < 80 * whole THEN 'A'
        WHEN 100 * (through - issued_value) < 95 * whole THEN 'B'
        ELSE 'C' END AS abc_class
FROM ranked
