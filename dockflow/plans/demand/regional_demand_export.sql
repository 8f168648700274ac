SELECT city_id, week_start, region, count(*) AS stations,
       concat(
           'net_add: [', string_agg(array_to_string(net_add, ' ') || E'\n', '' ORDER BY station_id),
           E']\nini_bikes: [', repeat('5.0' || repeat(' 0.0', 23) || E'\n', count(*)),
           E']\nstation_id: [', string_agg(station_id, ' ' ORDER BY station_id), E'\n]'
       ) AS document
FROM day_profiles
JOIN (SELECT DISTINCT * FROM station_regions) USING (station_id)
GROUP BY ALL
