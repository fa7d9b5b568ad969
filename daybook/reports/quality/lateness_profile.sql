WITH delays AS (
    SELECT country, os, count(*) AS events,
        list((received_date - date)::INTEGER ORDER BY received_date - date) AS sorted,
        avg((received_date = date)::INTEGER) AS same_day_share,
        avg((received_date - date > 30)::INTEGER) AS too_late_share
    FROM (${dated_events})
    WHERE date <= received_date
    GROUP BY ALL
)
SELECT country, os, events, sorted[(50 * events + 99) // 100] AS p50_days,
    sorted[(90 * events + 99) // 100] AS p90_days, sorted[(99 * events + 99) // 100] AS p99_days,
    same_day_share, too_late_share
FROM delays
