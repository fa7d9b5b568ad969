SELECT * REPLACE (1 AS latest)
FROM (FROM event_count QUALIFY latest = min(latest) OVER (PARTITION BY date))
