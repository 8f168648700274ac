SELECT city_id, day, side,
       row_number() OVER (PARTITION BY city_id, day, side ORDER BY count(*) DESC, station_id)::INT - 1 AS position,
       station_id, count(*) AS trips
FROM timed_ends
GROUP BY city_id, day, side, station_id
QUALIFY position < 10
