-- Distinct and first-seen identified devices per day and week of the relation named seen.
WITH days AS (
    SELECT date, f_device_id, date = min(date) OVER (PARTITION BY f_device_id) AS is_first
    FROM seen
    WHERE f_device_id IS NOT NULL
), periods AS (
    SELECT date, 'daily' AS duration, f_device_id, is_first FROM days
    UNION ALL
    SELECT date_trunc('week', date)::DATE, 'weekly', f_device_id, is_first FROM days
)
SELECT date, duration, count(DISTINCT f_device_id) AS active_users_count,
    count(DISTINCT f_device_id) FILTER (is_first) AS new_users_count
FROM periods
GROUP BY ALL
