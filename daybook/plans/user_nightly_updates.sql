-- Each night sees the store as it stands then. Its rows last unless the next night's window, which
-- begins one day later, covers them; the last night's rows all stay.
WITH fresh AS (
    FROM (${device_days}) WHERE received_date BETWEEN '2024-04-11' AND '2024-04-13'
), nightly_stores AS (
    SELECT night, stored.*
    FROM (VALUES (DATE '2024-04-11'), (DATE '2024-04-12'), (DATE '2024-04-13')) nights(night)
    JOIN LATERAL (
        FROM device_store WHERE received_date NOT BETWEEN '2024-04-11' AND night
        UNION ALL
        FROM fresh WHERE received_date <= night
    ) stored ON date BETWEEN night - 30 AND night
)
FROM (WITH seen AS (FROM nightly_stores WHERE night = '2024-04-11') FROM (${user_counts}))
WHERE date < '2024-03-13'
UNION ALL
FROM (WITH seen AS (FROM nightly_stores WHERE night = '2024-04-12') FROM (${user_counts}))
WHERE date < '2024-03-14'
UNION ALL
FROM (WITH seen AS (FROM nightly_stores WHERE night = '2024-04-13') FROM (${user_counts}))
UNION ALL
SELECT * EXCLUDE (latest) FROM active_users
WHERE latest <> 0 AND date NOT BETWEEN '2024-03-12' AND '2024-04-13'
