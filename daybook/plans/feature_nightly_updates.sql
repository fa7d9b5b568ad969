-- Three nightly updates leave the same table as one update of all three days.
WITH store AS (
    FROM feature_store WHERE received_date NOT BETWEEN '2024-04-11' AND '2024-04-13'
    UNION ALL
    FROM (${use_counts}) WHERE received_date BETWEEN '2024-04-11' AND '2024-04-13'
), counted AS (
    FROM store WHERE date BETWEEN '2024-03-12' AND '2024-04-13'
)
SELECT * FROM (${funnel_counts})
UNION ALL
SELECT * EXCLUDE (latest) FROM event_count
WHERE latest <> 0 AND date NOT BETWEEN '2024-03-12' AND '2024-04-13'
