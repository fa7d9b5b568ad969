WITH stopped AS (
    SELECT min(date) AS first_day, max(date) AS last_day FROM active_users WHERE latest = 0
), seen AS (
    FROM device_store SEMI JOIN stopped ON date BETWEEN first_day AND last_day
)
SELECT * FROM (${user_counts})
UNION ALL
SELECT * EXCLUDE (latest) FROM active_users ANTI JOIN stopped ON date BETWEEN first_day AND last_day
