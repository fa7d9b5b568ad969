WITH kept AS (${timely_events})
SELECT date, e_key, country, os, count(*) AS events,
    count(*) FILTER (received_date > date) AS late_events
FROM kept
WHERE (SELECT max(received_date) FROM kept) - date > 30
GROUP BY ALL
