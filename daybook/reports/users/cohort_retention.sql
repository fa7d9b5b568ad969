WITH weeks AS (
    SELECT DISTINCT f_device_id, date_trunc('week', date)::DATE AS week,
        date_trunc('week', min(date) OVER (PARTITION BY f_device_id))::DATE AS cohort_week
    FROM device_store
    WHERE f_device_id IS NOT NULL
), asked AS (
    SELECT *,
        unnest(generate_series(0, ((SELECT max(week) FROM weeks) - cohort_week) // 7))::INTEGER
            AS weeks_after
    FROM weeks
)
SELECT cohort_week, weeks_after, count(DISTINCT f_device_id) AS cohort_size,
    count(*) FILTER (week = cohort_week + 7 * weeks_after) AS retained_users,
    retained_users / cohort_size AS retention
FROM asked
GROUP BY cohort_week, weeks_after
