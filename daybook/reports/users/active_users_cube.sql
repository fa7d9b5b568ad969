WITH seen AS (
    SELECT f_device_id, country, os, date AS day,
        min(date) OVER (PARTITION BY f_device_id) AS first_day,
        unnest(['daily', 'weekly', 'monthly']) AS duration, unnest(['day', 'week', 'month']) AS unit
    FROM (${timely_events})
    WHERE f_device_id IS NOT NULL
)
SELECT date_trunc(unit, day)::DATE AS date, duration,
    if(grouping(s.country) = 1, 'All', s.country) AS country,
    if(grouping(s.os) = 1, 'All', s.os) AS os, grouping(s.country, s.os)::INTEGER AS rollup_level,
    count(DISTINCT f_device_id) AS active_users_count,
    count(DISTINCT f_device_id) FILTER (date_trunc(unit, first_day) = date_trunc(unit, day))
        AS new_users_count
FROM seen s
GROUP BY date, duration, CUBE (s.country, s.os)
