WITH kept AS (
    SELECT f_device_id, date, min(date) OVER (PARTITION BY f_device_id) AS first_day
    FROM (${timely_events})
    WHERE f_device_id IS NOT NULL
), newcomers AS (
    SELECT f_device_id, first_day, bool_or(date - first_day BETWEEN 7 AND 13) AS returned
    FROM kept k
    WHERE first_day <= (SELECT max(received_date) - 13 FROM app_events)
        AND NOT EXISTS (
            FROM device_store s WHERE s.f_device_id = k.f_device_id AND s.date < k.first_day
        )
    GROUP BY ALL
), tried AS (
    SELECT DISTINCT f_device_id, date AS first_day, feature
    FROM (${feature_uses})
    WHERE e_key = 'tryout'
)
SELECT feature, count(*) AS new_users, count(*) FILTER (returned) AS retained_users,
    retained_users / new_users AS retention
FROM newcomers
LEFT JOIN tried USING (f_device_id, first_day)
GROUP BY feature
