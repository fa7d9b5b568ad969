-- Each request sees the store as it and the earlier ones left it. Its rows last unless the window
-- of a later request covers them.
WITH updates AS MATERIALIZED (
    FROM (${checked_requests}) WHERE status = 'ok' AND NOT is_init AND job_family = 'user'
), stored AS (
    SELECT *, false AS is_fresh FROM device_store UNION SELECT *, true FROM (${device_days})
), seen AS (
    SELECT request_id, date, f_device_id
    FROM updates own JOIN stored ON date BETWEEN range_start - 30 AND range_end
    WHERE is_fresh = EXISTS (
        FROM updates done
        WHERE done.request_id <= own.request_id
            AND received_date BETWEEN done.range_start AND done.range_end
    )
), periods AS (
    SELECT request_id, date, 'daily' AS duration, f_device_id FROM seen
    UNION ALL
    SELECT DISTINCT request_id, date_trunc('week', date)::DATE, 'weekly', f_device_id FROM seen
), firsts AS (
    SELECT request_id, min(date) AS date, duration FROM periods
    GROUP BY request_id, duration, f_device_id
), written AS (
    FROM (SELECT * EXCLUDE (f_device_id), count(*) AS active_users_count FROM periods GROUP BY ALL)
    JOIN (SELECT *, count(*) AS new_users_count FROM firsts GROUP BY ALL)
        USING (request_id, date, duration)
    UNION ALL
    SELECT NULL, * EXCLUDE (latest) FROM active_users WHERE latest <> 0 OR NOT EXISTS (FROM updates)
)
SELECT * EXCLUDE (request_id) FROM written
WHERE NOT EXISTS (
    FROM updates later
    WHERE (later.request_id > written.request_id) IS NOT FALSE
        AND date BETWEEN range_start - 30 AND range_end
)
