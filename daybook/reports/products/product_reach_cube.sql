SELECT date_trunc('month', date)::DATE AS month_start,
    if(grouping(u.country) = 1, 'All', u.country) AS country,
    if(grouping(u.os) = 1, 'All', u.os) AS os, coalesce(u.product, 'All') AS product,
    grouping(u.country, u.os, u.product)::INTEGER AS rollup_level,
    count(DISTINCT f_device_id) FILTER (e_key = 'tryout') AS tryout_devices,
    count(DISTINCT f_device_id) FILTER (e_key = 'capture') AS capture_devices,
    count(DISTINCT f_device_id) FILTER (e_key = 'save') AS save_devices
FROM (${product_uses}) u
WHERE e_key IN ('tryout', 'capture', 'save') AND f_device_id IS NOT NULL
GROUP BY month_start, CUBE (u.country, u.os, u.product)
