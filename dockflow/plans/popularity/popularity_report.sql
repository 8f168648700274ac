WITH counts AS (
    SELECT * FROM (
        SELECT city_id, 'path' AS report, start_station_id, end_station_id, start_station_name, end_station_name,
               start_station_latitude, start_station_longitude, end_station_latitude, end_station_longitude,
               count(*) AS trips
        FROM trips GROUP BY ALL
    ) WHERE COLUMNS(*) IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM (
        SELECT city_id, 'start' AS report, start_station_id, start_station_name, count(*) AS trips
        FROM trips GROUP BY ALL
    ) WHERE COLUMNS(*) IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM (
        SELECT city_id, 'end' AS report, end_station_id, end_station_name, count(*) AS trips
        FROM trips GROUP BY ALL
    ) WHERE COLUMNS(*) IS NOT NULL
), keyed AS (
    SELECT *, row_number() OVER (
               PARTITION BY city_id, report
               ORDER BY start_station_id, end_station_id, start_station_name, end_station_name,
                        start_station_latitude, start_station_longitude, end_station_latitude, end_station_longitude
           ) - 1 AS key_position
    FROM counts
)
SELECT city_id, report, key_position,
       row_number() OVER (PARTITION BY city_id, report ORDER BY trips DESC, key_position) - 1 AS count_position,
       * EXCLUDE (city_id, report, key_position)
FROM keyed
