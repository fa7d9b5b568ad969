WITH weekly AS (
    SELECT date_trunc('week', date)::DATE AS week_start, product,
        count(DISTINCT f_device_id) AS devices
    FROM (${product_uses})
    WHERE e_key = 'tryout' AND f_device_id IS NOT NULL
    GROUP BY ALL
), gains AS (
    SELECT w.*, coalesce(p.devices, 0) AS previous_devices, w.devices - previous_devices AS gain
    FROM weekly w
    LEFT JOIN weekly p ON p.product = w.product AND p.week_start = w.week_start - 7
)
SELECT week_start,
    (row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, product))::INTEGER AS place,
    product, devices, previous_devices, gain
FROM gains
WHERE gain > 0
QUALIFY place <= 20
