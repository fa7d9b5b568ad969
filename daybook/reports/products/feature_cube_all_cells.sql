SELECT date, if(grouping(c.country) = 1, 'All', c.country) AS country,
    if(grouping(c.os) = 1, 'All', c.os) AS os, coalesce(c.feature, 'All') AS feature,
    coalesce(c.value, 'All') AS value, sku_or_item,
    grouping(c.country, c.os, c.feature, c.value)::INTEGER AS rollup_level,
    sum(tryouts)::BIGINT AS tryout_count, sum(captures)::BIGINT AS capture_count,
    sum(saves)::BIGINT AS save_count
FROM (${labelled_counts}) c
GROUP BY date, sku_or_item, CUBE (c.country, c.os, c.feature, c.value)
