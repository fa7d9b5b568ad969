-- One row per event and distinct product.
SELECT DISTINCT event_no, date, e_key, country, os, f_device_id, upper(piece) AS product
FROM (SELECT *, unnest(string_split(map_value, '^')) AS piece FROM (${listed_entries}))
WHERE piece <> ''
