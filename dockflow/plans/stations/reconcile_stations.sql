SELECT station_id, coordinates, arg_min(station_name, n) AS station_name, arg_min(city_id, n) AS city_id,
       sum(trip_count)::BIGINT AS trip_count,
       coalesce(list(station_name ORDER BY station_name) FILTER (n > 1), []) AS other_names
FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, coordinates ORDER BY trip_count DESC, station_name) AS n
    FROM stations
)
GROUP BY station_id, coordinates
