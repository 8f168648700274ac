SELECT city_id, week_start, start_station_id, end_station_id, start_station_name, end_station_name,
       start_lat AS start_station_latitude, start_lon AS start_station_longitude,
       end_lat AS end_station_latitude, end_lon AS end_station_longitude, count(*) AS trips,
       if(start_station_id = end_station_id, 0, round_even(distance_m, 0) / 1000) AS distance_km
FROM rides
LEFT JOIN (SELECT DISTINCT * FROM road_legs) ON from_id = start_station_id AND to_id = end_station_id
WHERE week_start IS NOT NULL AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL
  AND start_station_name IS NOT NULL AND end_station_name IS NOT NULL
GROUP BY ALL
