SELECT * FROM device_store WHERE received_date NOT BETWEEN '2024-03-08' AND '2024-04-04'
UNION ALL
SELECT * FROM (${device_days}) WHERE received_date BETWEEN '2024-03-08' AND '2024-04-04'
