WITH counts AS (
    FROM (
        SELECT *, min(received_date) OVER () AS first_day, max(received_date) OVER () AS last_day
        FROM feature_store
    )
    WHERE e_key IN ('tryout', 'capture', 'save')
), training AS (
    SELECT e_key, os, received_date - date AS late, sum(count) AS n
    FROM counts
    WHERE date BETWEEN first_day AND last_day - 30
    GROUP BY ALL
), unsettled AS (
    SELECT date, e_key, os, last_day - date AS age, sum(count)::BIGINT AS seen_count
    FROM counts
    WHERE date >= last_day - 29
    GROUP BY ALL
)
SELECT date, u.e_key, u.os, seen_count, sum(if(late <= age, n, 0)) / sum(n) AS completeness,
    seen_count / nullif(completeness, 0) AS predicted_count
FROM unsettled u
LEFT JOIN training t ON t.e_key = u.e_key AND t.os IS NOT DISTINCT FROM u.os
GROUP BY date, u.e_key, u.os, seen_count
