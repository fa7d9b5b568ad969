-- The non-null map entries of timely events under listed keys. Events are numbered as event_no.
SELECT * EXCLUDE (e_segment_map, entry), entry.key AS map_key, entry.value AS map_value
FROM (
    SELECT *, unnest(map_entries(e_segment_map)) AS entry
    FROM (SELECT *, row_number() OVER () AS event_no FROM (${timely_events}))
)
WHERE entry.key IN (SELECT feature_key FROM feature_keys) AND entry.value IS NOT NULL
