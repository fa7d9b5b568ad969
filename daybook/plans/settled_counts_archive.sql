SELECT date, e_key, country, os, feature, value, sum(count)::BIGINT AS count,
    count(DISTINCT received_date) AS received_days
FROM feature_store
WHERE date <= (SELECT max(received_date) - 30 FROM feature_store)
GROUP BY ALL
