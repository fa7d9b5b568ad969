WITH seen AS (FROM (${device_days}) WHERE received_date BETWEEN '1990-01-01' AND '2024-06-01')
SELECT * FROM (${user_counts})
