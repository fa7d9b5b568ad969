-- The published funnel of the feature store rows in the relation named counted.
WITH stages AS (
    SELECT date, e_key, country, os, feature, value, sum(count) AS n FROM counted GROUP BY ALL
), complete AS (
    SELECT date, country, os, lower(split_part(feature, '_', 1)) AS name, upper(value) AS product,
        if(split_part(feature, '_', 2) = 'sku', 'sku', 'item') AS sku_or_item,
        t.n AS tryouts, c.n AS captures, s.n AS saves
    FROM (FROM stages WHERE e_key = 'tryout') t
    JOIN (FROM stages WHERE e_key = 'capture') c USING (date, country, os, feature, value)
    JOIN (FROM stages WHERE e_key = 'save') s USING (date, country, os, feature, value)
), rolled AS (
    SELECT date, country, os, name, product, sku_or_item,
        sum(tryouts) AS tryouts, sum(captures) AS captures, sum(saves) AS saves
    FROM complete
    GROUP BY date, sku_or_item, CUBE (country, os, name, product)
)
SELECT date, coalesce(country, 'All') AS country, coalesce(os, 'All') AS os,
    coalesce(name, 'All') AS feature, coalesce(product, 'All') AS value, sku_or_item,
    sum(tryouts)::BIGINT AS tryout_count, sum(captures)::BIGINT AS capture_count,
    sum(saves)::BIGINT AS save_count
FROM rolled
GROUP BY 1, 2, 3, 4, 5, 6
