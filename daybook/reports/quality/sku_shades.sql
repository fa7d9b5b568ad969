WITH pieces AS MATERIALIZED (
    SELECT event_no, map_key, lower(split_part(map_key, '_', 1)) AS feature,
        split_part(map_key, '_', 2) = 'sku' AS is_sku,
        upper(unnest(string_split(map_value, '^'))) AS product
    FROM (${listed_entries})
    WHERE e_key = 'save'
), skus AS (
    SELECT event_no, feature, min(product) AS sku FROM pieces WHERE is_sku AND product <> ''
    GROUP BY event_no, feature, map_key HAVING count(DISTINCT product) = 1
), shades AS (
    SELECT event_no, feature, min(product) AS shade FROM pieces WHERE NOT is_sku AND product <> ''
    GROUP BY event_no, feature HAVING count(DISTINCT product) = 1
), votes AS (
    SELECT feature, sku, shade, count(*) AS n
    FROM skus
    JOIN shades USING (event_no, feature)
    GROUP BY ALL
)
SELECT feature, sku, first(shade ORDER BY n DESC, shade) AS shade, sum(n)::BIGINT AS saves,
    max(n) / sum(n) AS agreement
FROM votes
GROUP BY ALL
