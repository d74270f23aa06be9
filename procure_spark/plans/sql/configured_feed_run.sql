SELECT o_orderkey, o_custkey, o_orderstatus, o_totalprice,
    CAST(o_orderdate AS TIMESTAMP) AS o_orderdate, o_orderpriority,
    strftime(o_orderdate, '%Y') AS year, strftime(o_orderdate, '%m') AS month,
    first(o_orderkey) OVER (run ORDER BY o_orderdate DESC, o_orderkey DESC) AS last_id,
    count(*) OVER run AS record_count
FROM orders
WHERE o_orderdate > TIMESTAMP '1970-01-01'
    OR (o_orderdate = TIMESTAMP '1970-01-01' AND o_orderkey > 0)
WINDOW run AS (PARTITION BY o_orderdate < TIMESTAMP '1999-01-01')
