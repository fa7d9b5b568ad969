WITH expected AS (
    SELECT date, coalesce(e.country, 'All') AS country, coalesce(e.os, 'All') AS os,
        coalesce(e.feature, 'All') AS feature, coalesce(e.value, 'All') AS value, sku_or_item,
        [sum(tryout_count), sum(capture_count), sum(save_count)]::BIGINT[] AS due
    FROM event_count e
    WHERE latest <> 0 AND 'All' NOT IN (e.country, e.os, e.feature, e.value)
    GROUP BY date, sku_or_item, CUBE (e.country, e.os, e.feature, e.value)
    HAVING grouping(e.country, e.os, e.feature, e.value) > 0
), published AS (
    SELECT date, country, os, feature, value, sku_or_item,
        [sum(tryout_count), sum(capture_count), sum(save_count)]::BIGINT[] AS shown
    FROM event_count
    WHERE latest <> 0 AND 'All' IN (country, os, feature, value)
    GROUP BY ALL
), compared AS (
    SELECT * REPLACE (coalesce(due, [0, 0, 0]) AS due, coalesce(shown, [0, 0, 0]) AS shown)
    FROM expected
    FULL JOIN published USING (date, country, os, feature, value, sku_or_item)
)
SELECT * EXCLUDE (due, shown),
    shown[1] AS tryout_count, shown[2] AS capture_count, shown[3] AS save_count,
    due[1] AS expected_tryout_count, due[2] AS expected_capture_count, due[3] AS expected_save_count
FROM compared
WHERE due <> shown
