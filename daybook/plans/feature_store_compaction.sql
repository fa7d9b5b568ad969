SELECT received_date, date, e_key, country, os, feature, value, sum(count)::BIGINT AS count
FROM feature_store
GROUP BY ALL
