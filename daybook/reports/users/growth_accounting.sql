WITH weeks AS (
    SELECT DISTINCT f_device_id, date_trunc('week', date)::DATE AS week
    FROM device_store
    WHERE f_device_id IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week_start
    FROM weeks
), standing AS (
    SELECT week_start, f_device_id, bool_or(week = week_start) AS this_week,
        bool_or(week = week_start - 7) AS last_week, bool_or(week < week_start) AS earlier
    FROM calendar
    JOIN weeks ON week <= week_start
    GROUP BY ALL
)
SELECT week_start, count(*) FILTER (this_week) AS active_count,
    count(*) FILTER (this_week AND NOT earlier) AS new_count,
    count(*) FILTER (this_week AND last_week) AS retained_count,
    count(*) FILTER (this_week AND earlier AND NOT last_week) AS returned_count,
    count(*) FILTER (last_week AND NOT this_week) AS lost_count
FROM standing
GROUP BY ALL
