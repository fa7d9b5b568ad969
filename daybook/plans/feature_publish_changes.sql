WITH counted AS (
    FROM feature_store WHERE date BETWEEN '2024-02-07' AND '2024-04-04'
), earlier AS (
    SELECT date, country, os, feature, value, sku_or_item,
        list([tryout_count, capture_count, save_count]) AS figures
    FROM event_count
    WHERE latest = 1 AND date BETWEEN '2024-02-07' AND '2024-04-04'
    GROUP BY ALL
)
SELECT date, country, os, feature, value, sku_or_item,
    CASE WHEN figures IS NULL THEN 'insert' WHEN save_count IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    coalesce(len(figures), 0) AS old_rows, tryout_count, capture_count, save_count
FROM (${funnel_counts})
FULL JOIN earlier USING (date, country, os, feature, value, sku_or_item)
WHERE figures IS DISTINCT FROM [[tryout_count, capture_count, save_count]]
