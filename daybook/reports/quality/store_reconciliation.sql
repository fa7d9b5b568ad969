WITH amounts AS (
    SELECT 'feature' AS family, received_date, date, [e_key, country, os, feature, value] AS labels,
        count AS raw, 0 AS held
    FROM (${use_counts})
    UNION ALL
    SELECT 'feature', received_date, date, [e_key, country, os, feature, value], 0, count
    FROM feature_store
    UNION ALL SELECT 'user', received_date, date, [f_device_id], 1, 0 FROM (${device_days})
    UNION ALL SELECT 'user', received_date, date, [f_device_id], 0, 1 FROM device_store
), cells AS (
    SELECT family, received_date, date, labels, sum(raw) AS raw, sum(held) AS held
    FROM amounts
    GROUP BY ALL
), calendar AS (
    SELECT family, unnest(generate_series(
        (SELECT min(received_date) FROM app_events), last_day, INTERVAL 1 DAY
    ))::DATE AS received_date
    FROM (
        SELECT 'feature' AS family, max(received_date) AS last_day FROM feature_store
        UNION ALL SELECT 'user', max(received_date) FROM device_store
    )
)
SELECT family, received_date, count(*) FILTER (held = 0) AS only_in_raw,
    count(*) FILTER (raw = 0) AS only_in_store,
    count(*) FILTER (raw > 0 AND held > 0 AND raw <> held) AS differing,
    count(*) FILTER (raw = held) AS matching, only_in_raw + only_in_store + differing > 0 AS stale
FROM calendar
LEFT JOIN cells USING (family, received_date)
GROUP BY family, received_date
