-- Queued requests with their status, family and range of received days.
WITH typed AS (
    SELECT *, starts_with(job_mode, 'init') AS is_init,
        coalesce(nullif(end_date, ''), start_date) AS last_text
    FROM run_requests
), ranged AS (
    SELECT *,
        if(is_init, DATE '1990-01-01', TRY_CAST(start_date AS DATE)) AS range_start,
        if(is_init, requested_on, TRY_CAST(last_text AS DATE)) AS range_end
    FROM typed
)
SELECT request_id, is_init, range_start, range_end,
    if(starts_with(family, 'user'), 'user', 'feature') AS job_family,
    CASE
        WHEN (is_init OR starts_with(job_mode, 'update')) IS NOT TRUE THEN 'bad_mode'
        WHEN NOT is_init AND (
            range_start::VARCHAR = start_date AND range_end::VARCHAR = last_text
            AND length(start_date || last_text) = 20
        ) IS NOT TRUE THEN 'bad_date'
        WHEN range_start > range_end THEN 'bad_range'
        WHEN regexp_matches(family, '^(feature|user)') IS NOT TRUE THEN 'bad_family'
        ELSE 'ok'
    END AS status
FROM ranged
