SELECT *
FROM (SELECT city_id, week_start, end_station_id, end_station_name, count(*) AS trips FROM rides GROUP BY ALL)
WHERE COLUMNS(*) IS NOT NULL
