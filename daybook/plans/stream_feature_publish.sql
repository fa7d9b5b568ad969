WITH counted AS (FROM feature_store)
SELECT * FROM (${funnel_counts})
