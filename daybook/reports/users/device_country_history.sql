WITH days AS (
    SELECT f_device_id, date, country
    FROM (${timely_events})
    WHERE f_device_id IS NOT NULL AND country IS NOT NULL
    GROUP BY f_device_id, date, country
    QUALIFY row_number() OVER (PARTITION BY f_device_id, date ORDER BY count(*) DESC, country) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY f_device_id ORDER BY date)
        - row_number() OVER (PARTITION BY f_device_id, country ORDER BY date) AS stay
    FROM days
)
SELECT f_device_id, min(date) AS valid_from,
    lead(min(date)) OVER (PARTITION BY f_device_id ORDER BY min(date)) - 1 AS valid_to,
    country, count(*) AS active_days
FROM numbered
GROUP BY f_device_id, country, stay
