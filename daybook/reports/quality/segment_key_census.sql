WITH sent AS (
    SELECT received_date, unnest(map_keys(e_segment_map)) AS map_key,
        unnest(map_values(e_segment_map)) AS value
    FROM app_events
)
SELECT map_key, map_key IN (FROM feature_keys) AS listed, count(received_date) AS entries,
    count(received_date) - count(value) AS null_values,
    count(*) FILTER (contains(value, '^')) AS multi_values,
    count(DISTINCT value) AS distinct_values, max(length(value))::INTEGER AS longest_value,
    min(received_date) AS first_received, max(received_date) AS last_received
FROM (SELECT map_key FROM sent UNION SELECT feature_key FROM feature_keys)
LEFT JOIN sent USING (map_key)
GROUP BY map_key
