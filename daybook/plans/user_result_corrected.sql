WITH seen AS (FROM device_store)
SELECT * FROM (${distinct_user_counts})
WHERE date BETWEEN if(duration = 'daily', DATE '2024-02-07', DATE '2024-02-05') AND '2024-04-04'
UNION ALL
SELECT * EXCLUDE (latest) FROM active_users
WHERE latest <> 0
    AND NOT (duration = 'daily' AND date BETWEEN '2024-02-07' AND '2024-04-04')
    AND NOT (duration = 'weekly' AND date BETWEEN '2024-02-05' AND '2024-04-04')
