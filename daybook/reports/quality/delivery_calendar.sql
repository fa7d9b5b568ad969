WITH calendar AS (
    SELECT unnest(generate_series(min(received_date), max(received_date), INTERVAL 1 DAY))::DATE
        AS received_date
    FROM app_events
), judged AS (
    SELECT *, coalesce(received_date - date BETWEEN 0 AND 30, false) AS kept FROM (${dated_events})
)
SELECT received_date, count(kept) AS events, count(DISTINCT a_complex_time) AS deliveries,
    count(*) FILTER (kept) AS kept_events,
    count(DISTINCT f_device_id) FILTER (kept) AS kept_devices,
    min(date) FILTER (kept) AS oldest_date,
    CASE WHEN events = 0 THEN 'missing' WHEN kept_events = 0 THEN 'unusable' ELSE 'ok' END AS status
FROM calendar
LEFT JOIN judged USING (received_date)
GROUP BY received_date
