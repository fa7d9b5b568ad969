-- One row per event, listed key and distinct piece.
SELECT *, map_key AS feature,
    unnest(list_distinct(string_split(rtrim(map_value, '^'), '^'))) AS value
FROM (${listed_entries})
WHERE NOT regexp_full_match(map_value, '\^+')
