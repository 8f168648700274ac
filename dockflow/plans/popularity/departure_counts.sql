SELECT *
FROM (SELECT city_id, week_start, start_station_id, start_station_name, count(*) AS trips FROM rides GROUP BY ALL)
WHERE COLUMNS(*) IS NOT NULL
