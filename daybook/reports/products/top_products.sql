WITH saved AS (
    SELECT date_trunc('month', date)::DATE AS month_start, country, feature, sku_or_item, value,
        sum(saves)::BIGINT AS save_count, sum(tryouts)::BIGINT AS tryout_count
    FROM (${labelled_counts})
    WHERE value <> ''
    GROUP BY ALL
    HAVING save_count > 0
)
SELECT month_start, country, feature, sku_or_item,
    (row_number() OVER (peers ORDER BY save_count DESC, tryout_count DESC, value))::INTEGER
        AS place,
    value, save_count, tryout_count, save_count / sum(save_count) OVER peers AS save_share
FROM saved
WINDOW peers AS (PARTITION BY month_start, country, feature, sku_or_item)
QUALIFY place <= 10
