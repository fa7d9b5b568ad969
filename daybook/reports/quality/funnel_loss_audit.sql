WITH judged AS (
    SELECT date, e_key, count, country IS NULL OR os IS NULL AS unlabelled,
        count(DISTINCT e_key) OVER (PARTITION BY date, country, os, feature, value) AS as_sent,
        count(DISTINCT e_key) OVER (PARTITION BY date, country, os, feature, upper(value)) AS folded
    FROM feature_store
    WHERE e_key IN ('tryout', 'capture', 'save')
)
SELECT date, e_key, sum(count)::BIGINT AS total,
    sum(if(NOT unlabelled AND as_sent = 3, count, 0))::BIGINT AS published,
    sum(if(unlabelled, count, 0))::BIGINT AS lost_null_label,
    sum(if(NOT unlabelled AND as_sent < 3 AND folded = 3, count, 0))::BIGINT AS lost_to_case,
    sum(if(NOT unlabelled AND folded < 3, count, 0))::BIGINT AS lost_incomplete
FROM judged
GROUP BY ALL
