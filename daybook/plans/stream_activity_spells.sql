WITH days AS (
    SELECT f_device_id, date, count(*) AS events,
        date - lag(date) OVER (PARTITION BY f_device_id ORDER BY date) AS gap
    FROM (${timely_events})
    WHERE f_device_id IS NOT NULL
    GROUP BY f_device_id, date
), numbered AS (
    SELECT *, sum(if(gap > 7, 1, 0)) OVER (PARTITION BY f_device_id ORDER BY date) AS spell
    FROM days
)
SELECT f_device_id, min(date) AS first_date, max(date) AS last_date, count(*) AS active_days,
    sum(events)::BIGINT AS events
FROM numbered
GROUP BY f_device_id, spell
