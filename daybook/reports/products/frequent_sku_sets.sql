WITH saved AS MATERIALIZED (
    SELECT DISTINCT event_no, upper(piece) AS sku
    FROM (SELECT *, unnest(string_split(map_value, '^')) AS piece FROM (${listed_entries}))
    WHERE e_key = 'save' AND split_part(map_key, '_', 2) = 'sku' AND piece <> ''
), total AS (
    SELECT count(DISTINCT event_no) FROM saved
), ones AS (
    FROM saved QUALIFY count(*) OVER (PARTITION BY sku) >= greatest(3, (FROM total) / 500)
), twos AS (
    SELECT event_no, [s.sku, o.sku] AS members
    FROM ones s JOIN ones o USING (event_no) WHERE o.sku > s.sku
), threes AS (
    SELECT event_no, members || [sku] AS members
    FROM twos JOIN ones USING (event_no) WHERE sku > members[2]
), fours AS (
    SELECT event_no, members || [sku] AS members
    FROM threes JOIN ones USING (event_no) WHERE sku > members[3]
)
SELECT array_to_string(members, '^') AS skus, len(members)::INTEGER AS set_size, count(*) AS looks,
    count(*) / (FROM total) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY members
HAVING count(*) >= greatest(3, (FROM total) / 500)
