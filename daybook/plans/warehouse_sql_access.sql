WITH features AS (
    SELECT 'before' AS phase, * FROM feature_store
    UNION ALL SELECT 'after', * FROM (${feature_ingest})
), devices AS (
    SELECT 'before' AS phase, * FROM device_store UNION ALL SELECT 'after', * FROM (${user_ingest})
), published AS (
    SELECT 'event_count' AS table_name, date, tryout_count AS amount, latest FROM event_count
    UNION ALL SELECT 'active_users', date, active_users_count, latest FROM active_users
)
SELECT phase, 'feature_store' AS table_name, received_date AS day, count(*) AS row_count,
    sum(count)::BIGINT AS amount
FROM features GROUP BY ALL
UNION ALL
SELECT phase, 'device_store', received_date, count(*), count(DISTINCT f_device_id)
FROM devices GROUP BY ALL
UNION ALL
SELECT phase, table_name, date, count(*), sum(amount)::BIGINT
FROM published JOIN (VALUES ('before'), ('after')) phases(phase) ON phase = 'before' OR latest = 1
GROUP BY ALL
