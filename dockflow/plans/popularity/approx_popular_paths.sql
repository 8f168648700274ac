SELECT city_id, start_station_id, end_station_id, count(*) AS trips,
       sum(count(*)) OVER (PARTITION BY city_id)::BIGINT AS city_trips
FROM trips
WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
GROUP BY city_id, start_station_id, end_station_id
QUALIFY 100 * count(*) >= city_trips
