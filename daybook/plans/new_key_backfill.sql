WITH feature_keys AS (
    SELECT unnest(['nailcolor_item_guid', 'nailcolor_sku_guid', 'freckles_pattern_guid'])
        AS feature_key
)
SELECT * FROM feature_store WHERE feature NOT IN (FROM feature_keys)
UNION ALL
SELECT * FROM (${use_counts}) WHERE received_date IN (SELECT received_date FROM feature_store)
