WITH judged AS (
    SELECT f_device_id, (received_date - date)::INTEGER AS late
    FROM (${dated_events})
    WHERE f_device_id IS NOT NULL
), usual AS (
    SELECT f_device_id, late AS usual_days_late
    FROM judged
    WHERE late NOT BETWEEN 0 AND 30
    GROUP BY f_device_id, late
    QUALIFY row_number() OVER (PARTITION BY f_device_id ORDER BY count(*) DESC, late) = 1
)
SELECT f_device_id, count(*) AS events, count(*) FILTER (late BETWEEN 0 AND 30) AS kept_events,
    count(*) FILTER (late IS NULL) AS undated_events, usual_days_late
FROM judged
LEFT JOIN usual USING (f_device_id)
GROUP BY f_device_id, usual_days_late
HAVING kept_events < events / 2
