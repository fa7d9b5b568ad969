WITH seen AS (${timely_events})
SELECT * FROM (${distinct_user_counts})
