-- Feature store rows for all raw events.
SELECT received_date, date, e_key, country, os, feature, value, count(*) AS count
FROM (${piece_uses})
GROUP BY ALL
