SELECT *,
       row_number() OVER (PARTITION BY city_id, week_start ORDER BY start_station_id, end_station_id) - 1
           AS key_position,
       row_number() OVER (PARTITION BY city_id, week_start ORDER BY trips DESC, start_station_id, end_station_id) - 1
           AS count_position
FROM (SELECT city_id, week_start, start_station_id, end_station_id, count(*) AS trips FROM rides GROUP BY ALL)
WHERE COLUMNS(*) IS NOT NULL
