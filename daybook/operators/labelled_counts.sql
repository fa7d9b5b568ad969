-- The feature store's stage rows with published labels and a count column per stage.
SELECT date, country, os, lower(split_part(s.feature, '_', 1)) AS feature, upper(value) AS value,
    if(split_part(s.feature, '_', 2) = 'sku', 'sku', 'item') AS sku_or_item,
    if(e_key = 'tryout', count, 0) AS tryouts,
    if(e_key = 'capture', count, 0) AS captures,
    if(e_key = 'save', count, 0) AS saves
FROM feature_store s
WHERE e_key IN ('tryout', 'capture', 'save')
