SELECT date, days_after,
    count(DISTINCT f_device_id) FILTER (received_date <= date + days_after) AS known_users,
    count(DISTINCT f_device_id) AS final_users, known_users / final_users AS completeness
FROM (SELECT *, unnest(range(31))::INTEGER AS days_after FROM (${device_days}))
WHERE f_device_id IS NOT NULL AND date + days_after <= (SELECT max(received_date) FROM app_events)
GROUP BY date, days_after
