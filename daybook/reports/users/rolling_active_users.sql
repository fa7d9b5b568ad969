WITH seen AS (
    SELECT DISTINCT f_device_id, date AS day FROM device_store WHERE f_device_id IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date FROM seen
)
SELECT date, count(DISTINCT f_device_id) FILTER (day = date) AS users_1d,
    count(DISTINCT f_device_id) FILTER (day > date - 7) AS users_7d,
    count(DISTINCT f_device_id) AS users_30d, users_1d / nullif(users_30d, 0) AS stickiness
FROM calendar
LEFT JOIN seen ON day BETWEEN date - 29 AND date
GROUP BY date
