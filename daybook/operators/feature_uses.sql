-- One row per event and listed key that names a product.
SELECT *, lower(split_part(map_key, '_', 1)) AS feature
FROM (${listed_entries})
WHERE replace(map_value, '^', '') <> ''
