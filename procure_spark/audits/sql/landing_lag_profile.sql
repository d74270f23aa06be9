WITH exports AS (
    SELECT 'PUR' AS domain, id, last_updated, landed_at FROM pur_exports
    UNION ALL SELECT 'GRN', id, last_updated, landed_at FROM grn_exports
    UNION ALL SELECT 'ISSUE', id, last_updated, landed_at FROM issue_exports
), arrivals AS (
    SELECT domain, id, last_updated, min(landed_at) AS arrived,
        epoch_us(min(landed_at)) - epoch_us(last_updated) AS micros
    FROM exports GROUP BY domain, id, last_updated
), lags AS (
    SELECT domain, strftime(arrived, '%Y-%m') AS month,
        micros // 1000000 - CAST(micros % 1000000 < 0 AS INTEGER) AS lag,
        EXISTS (
            FROM arrivals AS b
            WHERE b.domain = a.domain AND b.id = a.id
                AND b.last_updated > a.last_updated AND b.arrived < a.arrived
        ) AS was_overtaken
    FROM arrivals AS a
)
SELECT domain, month, count(*) AS versions,
    list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag,
    list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS p95_lag,
    max(lag) AS max_lag, count(*) FILTER (was_overtaken) AS overtaken
FROM lags GROUP BY ALL
