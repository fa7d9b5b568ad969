-- Device store rows for all raw events.
SELECT DISTINCT received_date, date, f_device_id FROM (${timely_events})
