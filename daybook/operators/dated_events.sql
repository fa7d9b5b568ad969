-- Raw events with their parsed date, null unless it is a valid yyyy-MM-dd day.
SELECT *, f_country AS country, f_os AS os,
    CASE WHEN regexp_full_match(f_timestamp_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND f_timestamp_day NOT LIKE '0000%'
        THEN TRY_CAST(f_timestamp_day AS DATE) END AS date
FROM app_events
