SELECT city_id, side, hour,
       row_number() OVER (
           PARTITION BY city_id, side, hour ORDER BY count(*) DESC, station_id, station_name, coordinates
       )::INT - 1 AS position,
       station_id, station_name, coordinates, count(*) AS trips
FROM timed_ends
WHERE station_name IS NOT NULL
GROUP BY city_id, side, hour, station_id, station_name, coordinates
QUALIFY position < 10
