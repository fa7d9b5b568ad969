WITH saved AS MATERIALIZED (
    SELECT event_no, product, count(*) OVER (PARTITION BY product) AS looks
    FROM (${product_uses})
    WHERE e_key = 'save'
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS looks_both,
    a.looks AS looks_a, b.looks AS looks_b, count(*) / a.looks AS confidence,
    count(*) * (SELECT count(DISTINCT event_no) FROM saved) / (a.looks * b.looks) AS lift
FROM saved a
JOIN saved b ON a.event_no = b.event_no AND a.product < b.product
GROUP BY a.product, b.product, a.looks, b.looks
HAVING count(*) >= 3
