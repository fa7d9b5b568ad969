WITH daily AS (
    SELECT country, e_key, date, count(*) AS n
    FROM (${timely_events})
    WHERE e_key IN ('tryout', 'capture', 'save')
    GROUP BY ALL
), grid AS (
    SELECT *, unnest((
        SELECT generate_series(min(received_date), max(received_date), INTERVAL 1 DAY)
        FROM app_events
    ))::DATE AS date
    FROM (SELECT DISTINCT country, e_key FROM daily)
), series AS (
    SELECT g.*, coalesce(n, 0) AS events, list(coalesce(n, 0)) OVER (
        PARTITION BY g.country, g.e_key ORDER BY g.date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
    ) AS history
    FROM grid g
    LEFT JOIN daily d
        ON d.country IS NOT DISTINCT FROM g.country AND d.e_key = g.e_key AND d.date = g.date
)
SELECT date, country, e_key, events, list_avg(history) AS baseline,
    CASE WHEN list_unique(history) > 1 THEN (events - baseline) / list_stddev_samp(history) END
        AS z_score,
    coalesce(abs(z_score) > 3 + 1e-12, false) AS is_anomaly
FROM series
WHERE len(history) = 28
