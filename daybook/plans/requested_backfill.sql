WITH days AS (
    SELECT job_family AS family,
        unnest(generate_series(range_start, range_end, INTERVAL 1 DAY))::DATE AS received_date
    FROM (${checked_requests})
    WHERE status = 'ok' AND NOT is_init
), store_rows AS (
    SELECT 'feature' AS family, received_date, false AS is_new FROM feature_store
    UNION ALL SELECT 'user', received_date, false FROM device_store
    UNION ALL SELECT 'feature', received_date, true FROM (${use_counts})
    UNION ALL SELECT 'user', received_date, true FROM (${device_days})
)
SELECT family, received_date, requests,
    count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS rows_after
FROM (SELECT family, received_date, count(*) AS requests FROM days GROUP BY ALL)
LEFT JOIN store_rows USING (family, received_date)
GROUP BY ALL
