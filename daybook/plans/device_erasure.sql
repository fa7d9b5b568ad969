WITH erased(id) AS (
    VALUES ('00000000-0000-0000-0000-000000000000'), ('')
), with_ids AS (
    SELECT table_name, received_date, count(*) AS rows_before,
        count(*) FILTER (id IS NULL) AS rows_after
    FROM (
        SELECT 'app_events' AS table_name, received_date, f_device_id FROM app_events
        UNION ALL SELECT 'device_store', received_date, f_device_id FROM device_store
    ) LEFT JOIN erased ON f_device_id = id
    GROUP BY ALL
), touched AS (
    SELECT received_date FROM with_ids WHERE table_name = 'app_events' AND rows_after < rows_before
), recounted AS (
    SELECT received_date, count FROM feature_store WHERE received_date NOT IN (FROM touched)
    UNION ALL
    SELECT received_date, count(*) FROM (${piece_uses}) ANTI JOIN erased ON f_device_id = id
    WHERE received_date IN (FROM touched)
    GROUP BY received_date, date, e_key, country, os, feature, value
)
SELECT *, NULL::BIGINT AS count_before, NULL::BIGINT AS count_after FROM with_ids
UNION ALL
SELECT 'feature_store', received_date, was.n, coalesce(now.n, 0), was.uses, coalesce(now.uses, 0)
FROM (
    SELECT received_date, count(*) AS n, sum(count)::BIGINT AS uses FROM feature_store GROUP BY ALL
) was
LEFT JOIN (
    SELECT received_date, count(*) AS n, sum(count)::BIGINT AS uses FROM recounted GROUP BY ALL
) now USING (received_date)
