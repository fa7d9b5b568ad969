WITH counted AS (FROM feature_store WHERE date BETWEEN '2024-02-07' AND '2024-04-04')
SELECT * FROM (${funnel_counts})
UNION ALL
SELECT * EXCLUDE (latest) FROM event_count
WHERE latest <> 0 AND date NOT BETWEEN '2024-02-07' AND '2024-04-04'
