SELECT feature, upper(trim(value, ' ')) AS canonical_value, count(*) AS spellings,
    sum(n)::BIGINT AS total, first(value ORDER BY n DESC, value) AS main_spelling,
    (sum(n) - max(n))::BIGINT AS other_count
FROM (SELECT feature, value, sum(count) AS n FROM feature_store GROUP BY ALL)
GROUP BY feature, canonical_value
HAVING canonical_value <> '' AND spellings >= 2
