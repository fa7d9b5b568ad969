WITH devices AS (
    SELECT f_device_id, min(date) AS first_day, min(date) FILTER (e_key = 'save') AS first_save
    FROM (${timely_events})
    WHERE f_device_id IS NOT NULL
    GROUP BY ALL
), newcomers AS (
    SELECT date_trunc('month', first_day)::DATE AS cohort_month, first_save IS NOT NULL AS saved,
        coalesce(first_save, (SELECT max(received_date) FROM app_events)) - first_day AS observed
    FROM devices d
    WHERE NOT EXISTS (
        FROM device_store s WHERE s.f_device_id = d.f_device_id AND s.date < d.first_day
    )
), steps AS (
    SELECT cohort_month, days_after, count(*) FILTER (observed >= days_after) AS waiting,
        count(*) FILTER (saved AND observed = days_after) AS first_saves
    FROM (SELECT DISTINCT cohort_month, observed::INTEGER AS days_after FROM newcomers WHERE saved)
    JOIN newcomers USING (cohort_month)
    GROUP BY ALL
)
SELECT *, 1 - product(1 - first_saves / waiting) OVER curve AS saved_share
FROM steps
WINDOW curve AS (PARTITION BY cohort_month ORDER BY days_after)
