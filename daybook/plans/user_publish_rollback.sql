SELECT * REPLACE (1 AS latest)
FROM (FROM active_users QUALIFY latest = min(latest) OVER (PARTITION BY date))
