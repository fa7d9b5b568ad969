WITH saved AS (
    SELECT DISTINCT f_device_id, lower(split_part(map_key, '_', 1)) AS feature, date,
        upper(piece) AS sku
    FROM (SELECT *, unnest(string_split(map_value, '^')) AS piece FROM (${listed_entries}))
    WHERE e_key = 'save' AND f_device_id IS NOT NULL AND split_part(map_key, '_', 2) = 'sku'
        AND piece <> ''
), chosen AS (
    SELECT *, dense_rank() OVER (PARTITION BY f_device_id, feature ORDER BY date) AS nth,
        count(*) OVER (PARTITION BY f_device_id, feature, date) AS skus
    FROM saved
), flows AS (
    SELECT feature, a.sku AS from_sku, b.sku AS to_sku, count(DISTINCT f_device_id) AS devices,
        sum(1 / (a.skus * b.skus)) AS weight
    FROM chosen a
    JOIN (SELECT * REPLACE (nth - 1 AS nth) FROM chosen) b USING (f_device_id, feature, nth)
    GROUP BY ALL
)
SELECT *, weight / sum(weight) OVER (PARTITION BY feature, from_sku) AS share FROM flows
