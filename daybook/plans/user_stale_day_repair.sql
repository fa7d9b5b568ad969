WITH stale AS (
    SELECT received_date FROM (${store_reconciliation})
    WHERE family = 'user' AND stale
        AND received_date >= (SELECT min(received_date) FROM device_store)
        AND received_date <= (SELECT max(received_date) FROM app_events)
), republished AS (
    SELECT unnest(generate_series(
        min(received_date) - 30, max(received_date), INTERVAL 1 DAY
    ))::DATE
    FROM stale
), seen AS (
    FROM (
        FROM device_store WHERE received_date NOT IN (FROM stale)
        UNION ALL
        FROM (${device_days}) WHERE received_date IN (FROM stale)
    )
    WHERE date IN (FROM republished)
)
SELECT * FROM (${user_counts})
UNION ALL
SELECT * EXCLUDE (latest) FROM active_users
WHERE date NOT IN (FROM republished) AND (latest <> 0 OR NOT EXISTS (FROM stale))
