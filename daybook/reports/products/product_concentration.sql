WITH tried AS (
    SELECT date_trunc('month', date)::DATE AS month_start, feature, sku_or_item, value,
        sum(tryouts) AS n
    FROM (${labelled_counts})
    WHERE value <> '' AND tryouts > 0
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER best_first AS place, sum(n) OVER best_first - n AS ahead,
        sum(n) OVER (PARTITION BY month_start, feature, sku_or_item) AS total
    FROM tried
    WINDOW best_first AS (PARTITION BY month_start, feature, sku_or_item ORDER BY n DESC, value)
)
SELECT month_start, feature, sku_or_item, sum(n)::BIGINT AS tryout_count, count(*) AS products,
    count(*) FILTER (ahead * 100 < total * 80) AS core_products,
    (count(*) + 1 - 2 * sum(place * n) / sum(n)) / count(*) AS gini
FROM ranked
GROUP BY ALL
