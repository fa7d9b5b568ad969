WITH uses AS (
    SELECT product, f_device_id, date_trunc('week', date)::DATE AS week_start,
        date = min(date) OVER (PARTITION BY product, f_device_id) AS is_first
    FROM (${product_uses})
    WHERE e_key IN ('tryout', 'capture', 'save') AND f_device_id IS NOT NULL
), weekly AS (
    SELECT product, week_start, count(DISTINCT f_device_id) AS devices,
        count(DISTINCT f_device_id) FILTER (is_first) AS new_devices
    FROM uses
    GROUP BY ALL
)
SELECT *,
    (sum(new_devices) OVER (PARTITION BY product ORDER BY week_start))::BIGINT AS cumulative_devices
FROM weekly
