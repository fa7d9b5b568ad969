WITH counted AS (FROM (${use_counts}) WHERE received_date BETWEEN '1990-01-01' AND '2024-06-01')
SELECT * FROM (${funnel_counts})
