WITH products AS (
    SELECT duration,
        date_trunc(if(duration = 'weekly', 'week', 'month'), date)::DATE AS period_start,
        feature, sku_or_item, value, sum(tryouts)::BIGINT AS tryout_count,
        sum(captures)::BIGINT AS capture_count, sum(saves)::BIGINT AS save_count
    FROM (SELECT *, unnest(['weekly', 'monthly']) AS duration FROM (${labelled_counts}))
    GROUP BY ALL
)
SELECT *, capture_count / nullif(tryout_count, 0) AS capture_rate,
    save_count / nullif(tryout_count, 0) AS save_rate,
    save_rate / nullif(sum(save_count) OVER peers / nullif(sum(tryout_count) OVER peers, 0), 0)
        AS save_index
FROM products
WINDOW peers AS (PARTITION BY duration, period_start, feature, sku_or_item)
