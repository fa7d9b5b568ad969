WITH active AS (
    SELECT date, count(DISTINCT f_device_id) AS active_users_count
    FROM (${timely_events})
    GROUP BY ALL
), users AS (
    SELECT date, feature, count(DISTINCT f_device_id) FILTER (e_key = 'tryout') AS tryout_users,
        count(DISTINCT f_device_id) FILTER (e_key = 'save') AS save_users
    FROM (${feature_uses})
    WHERE e_key IN ('tryout', 'save') AND f_device_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, tryout_users / active_users_count AS tryout_share,
    save_users / active_users_count AS save_share
FROM users
JOIN active USING (date)
