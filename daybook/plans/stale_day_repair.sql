WITH stale AS (
    SELECT received_date FROM (${store_reconciliation})
    WHERE family = 'feature' AND stale
        AND received_date >= (SELECT min(received_date) FROM feature_store)
        AND received_date <= (SELECT max(received_date) FROM app_events)
), touched AS (
    SELECT received_date - unnest(range(31))::INTEGER AS date FROM stale
), repaired AS (
    SELECT * FROM feature_store WHERE received_date NOT IN (FROM stale)
    UNION ALL
    SELECT * FROM (${use_counts}) WHERE received_date IN (FROM stale)
), counted AS (
    FROM repaired WHERE date IN (FROM touched)
)
SELECT * FROM (${funnel_counts})
UNION ALL
SELECT * EXCLUDE (latest) FROM event_count
WHERE date NOT IN (FROM touched) AND (latest <> 0 OR NOT EXISTS (FROM stale))
