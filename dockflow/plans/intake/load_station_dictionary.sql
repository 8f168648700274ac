SELECT station_id, city_id, station_name,
       CASE WHEN located THEN latitude END AS latitude, CASE WHEN located THEN longitude END AS longitude,
       count(*) OVER (PARTITION BY station_id) AS entries
FROM parsed_stations
QUALIFY row_number() OVER (
    PARTITION BY station_id ORDER BY located DESC, trip_count DESC, station_name, coordinates
) = 1
