SELECT country, os,
    count(DISTINCT f_device_id) FILTER (is_current) AS users,
    count(*) FILTER (is_current AND e_key = 'tryout') AS tryouts,
    count(*) FILTER (is_current AND e_key = 'capture') AS captures,
    count(*) FILTER (is_current AND e_key = 'save') AS saves,
    saves / nullif(tryouts, 0) AS save_rate,
    count(DISTINCT f_device_id) FILTER (NOT is_current) AS previous_users,
    count(*) FILTER (NOT is_current AND e_key = 'tryout') AS previous_tryouts,
    count(*) FILTER (NOT is_current AND e_key = 'capture') AS previous_captures,
    count(*) FILTER (NOT is_current AND e_key = 'save') AS previous_saves,
    previous_saves / nullif(previous_tryouts, 0) AS previous_save_rate
FROM (SELECT *, date >= '2024-04-08' AS is_current FROM (${timely_events}))
WHERE date BETWEEN '2024-03-25' AND '2024-04-21'
GROUP BY country, os
