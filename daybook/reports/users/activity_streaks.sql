WITH days AS (
    SELECT *, date - lag(date) OVER (PARTITION BY f_device_id ORDER BY date) - 1 AS pause
    FROM (SELECT DISTINCT f_device_id, date FROM device_store WHERE f_device_id IS NOT NULL)
), runs AS (
    SELECT *, max(if(pause = 0, NULL, date)) OVER (PARTITION BY f_device_id ORDER BY date) AS since
    FROM days
)
SELECT f_device_id, min(date) AS first_date, max(date) AS last_date, count(*) AS active_days,
    count(DISTINCT since) AS streaks, max(date - since) + 1 AS longest_streak,
    first(since ORDER BY date - since DESC, since) AS longest_streak_start,
    coalesce(max(pause), 0)::INTEGER AS longest_pause
FROM runs
GROUP BY ALL
