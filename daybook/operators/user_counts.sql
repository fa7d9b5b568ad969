-- Active and new users, by the established rules, of the device rows in the relation named seen.
WITH days AS (
    SELECT DISTINCT received_date, date, f_device_id FROM seen
), periods AS (
    SELECT date, 'daily' AS duration, f_device_id FROM days
    UNION ALL
    SELECT DISTINCT date_trunc('week', date)::DATE, 'weekly', f_device_id FROM days
), firsts AS (
    SELECT min(date) AS date, duration FROM periods GROUP BY duration, f_device_id
)
SELECT *
FROM (SELECT date, duration, count(*) AS active_users_count FROM periods GROUP BY ALL)
JOIN (SELECT date, duration, count(*) AS new_users_count FROM firsts GROUP BY ALL)
    USING (date, duration)
