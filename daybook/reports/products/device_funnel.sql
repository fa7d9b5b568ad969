WITH uses AS (
    SELECT DISTINCT product, f_device_id, e_key, date
    FROM (${product_uses})
    WHERE f_device_id IS NOT NULL
), tried AS (
    SELECT product, f_device_id, min(date) AS t FROM uses WHERE e_key = 'tryout' GROUP BY ALL
), captured AS (
    SELECT product, f_device_id, t,
        min(date) FILTER (e_key = 'capture' AND date BETWEEN t AND t + 7) AS c
    FROM tried JOIN uses USING (product, f_device_id)
    GROUP BY ALL
), saved AS (
    SELECT product, f_device_id, t, c,
        min(date) FILTER (e_key = 'save' AND date BETWEEN c AND t + 7) AS s
    FROM captured JOIN uses USING (product, f_device_id)
    GROUP BY ALL
)
SELECT product, count(t) AS tried_devices, count(c) AS captured_devices, count(s) AS saved_devices,
    avg(s - t) AS mean_days_to_save
FROM saved
GROUP BY ALL
