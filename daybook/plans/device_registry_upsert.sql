WITH seen AS (
    SELECT f_device_id, date, true AS known FROM device_store
    UNION ALL
    SELECT f_device_id, date, false FROM (${timely_events})
)
SELECT f_device_id, min(date) AS first_date, max(date) AS last_date,
    CASE
        WHEN NOT bool_or(known) THEN 'inserted'
        WHEN min(date) < min(date) FILTER (known) OR max(date) > max(date) FILTER (known)
            THEN 'updated'
        ELSE 'unchanged'
    END AS change_type
FROM seen
WHERE f_device_id IS NOT NULL
GROUP BY f_device_id
