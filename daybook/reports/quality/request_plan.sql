WITH checked AS (
    ${checked_requests}
), daily AS (
    SELECT received_date, count(*) AS n FROM app_events GROUP BY ALL
), planned AS (
    SELECT request_id, job_family AS family, range_start, range_end,
        range_start - 30 AS window_start, coalesce(sum(n), 0)::BIGINT AS events,
        count(received_date) AS days_present
    FROM checked
    LEFT JOIN daily ON received_date BETWEEN range_start AND range_end
    WHERE status = 'ok'
    GROUP BY ALL
)
SELECT * FROM (SELECT request_id, status FROM checked) LEFT JOIN planned USING (request_id)
