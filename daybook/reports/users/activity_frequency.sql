WITH months AS (
    SELECT date_trunc('month', date)::DATE AS month_start, f_device_id,
        count(DISTINCT date)::INTEGER AS active_days
    FROM device_store
    WHERE f_device_id IS NOT NULL
    GROUP BY ALL
), placed AS (
    SELECT *, count(*) OVER (PARTITION BY month_start) AS everyone,
        cume_dist() OVER (PARTITION BY month_start ORDER BY active_days DESC) AS share_at_least
    FROM months
)
SELECT month_start, active_days, count(*) AS devices, count(*) / everyone AS share, share_at_least
FROM placed
GROUP BY month_start, active_days, everyone, share_at_least
