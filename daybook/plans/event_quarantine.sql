SELECT received_date, e_key, f_timestamp_day, f_device_id,
    CASE
        WHEN f_timestamp_day IS NULL THEN 'missing_date'
        WHEN date IS NULL THEN 'bad_date'
        WHEN date > received_date THEN 'future'
        ELSE 'too_late'
    END AS reason,
    (received_date - date)::INTEGER AS days_late
FROM (${dated_events})
WHERE date IS NULL OR received_date - date NOT BETWEEN 0 AND 30
