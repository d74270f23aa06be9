WITH versions AS (
    SELECT * EXCLUDE (batch_path, landed_at)
        REPLACE (strftime(grn_date, '%Y-%m-%d %H:%M:%S.%f') AS grn_date)
    FROM grn_exports
    QUALIFY row_number() OVER (PARTITION BY id, last_updated ORDER BY batch_path DESC) = 1
), cells AS (
    FROM versions
    UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (id, last_updated))))
)
SELECT id, last_updated AS changed_at, column_name, lag(new_value) OVER cell AS old_value, new_value
FROM cells
WINDOW cell AS (PARTITION BY id, column_name ORDER BY last_updated)
QUALIFY row_number() OVER cell > 1 AND old_value IS DISTINCT FROM new_value
