WITH copies AS (
    SELECT received_date, row_number() OVER alike AS nth, min(received_date) OVER alike AS first_day
    FROM app_events
    WINDOW alike AS (
        PARTITION BY e_key, f_timestamp_day, f_country, f_os, f_device_id,
            list_sort(map_entries(e_segment_map))
        ORDER BY received_date
    )
)
SELECT received_date, count(*) AS events, count(*) FILTER (nth = 1) AS first_copies,
    count(*) FILTER (nth > 1 AND received_date = first_day) AS same_day_repeats,
    count(*) FILTER (received_date > first_day) AS later_day_repeats
FROM copies
GROUP BY ALL
