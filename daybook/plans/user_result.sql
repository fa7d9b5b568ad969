WITH seen AS (FROM device_store WHERE date BETWEEN '2024-02-07' AND '2024-04-04')
SELECT * FROM (${user_counts})
UNION ALL
SELECT * EXCLUDE (latest) FROM active_users
WHERE latest <> 0 AND date NOT BETWEEN '2024-02-07' AND '2024-04-04'
