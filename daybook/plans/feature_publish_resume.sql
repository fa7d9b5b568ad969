WITH stopped AS (
    SELECT min(date) AS first_day, max(date) AS last_day FROM event_count WHERE latest = 0
), counted AS (
    FROM feature_store SEMI JOIN stopped ON date BETWEEN first_day AND last_day
)
SELECT * FROM (${funnel_counts})
UNION ALL
SELECT * EXCLUDE (latest) FROM event_count ANTI JOIN stopped ON date BETWEEN first_day AND last_day
