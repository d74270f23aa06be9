WITH RECURSIVE named AS (
    SELECT DISTINCT supplier_code,
        lower(regexp_replace(supplier_name, '[^A-Za-z0-9]', '', 'g')) AS name
    FROM (
        SELECT supplier_code, supplier_name FROM pur_lines
        UNION ALL SELECT supplier_code, supplier_name FROM grn_lines
    )
    WHERE trim(supplier_code, ' ') <> ''
), links AS (
    SELECT DISTINCT a.supplier_code AS here, b.supplier_code AS there
    FROM named AS a JOIN named AS b USING (name) WHERE name <> ''
), reachable(supplier_code, other) AS (
    SELECT supplier_code, supplier_code FROM named
    UNION
    SELECT supplier_code, there FROM reachable JOIN links ON here = other
)
SELECT supplier_code, min(other) AS cluster_code, count(*) AS cluster_size
FROM reachable GROUP BY ALL
