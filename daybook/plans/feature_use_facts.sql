SELECT received_date, date, e_key, f_device_id, country, os,
    lower(split_part(map_key, '_', 1)) AS feature,
    if(split_part(map_key, '_', 2) = 'sku', 'sku', 'item') AS sku_or_item, upper(value) AS value
FROM (${piece_uses})
