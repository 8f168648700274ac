WITH season AS (
    SELECT station_id, coordinates, station_name, min(city_id) AS city_id, count(*) AS trip_count
    FROM ends
    WHERE side = 'start' AND station_id IS NOT NULL AND station_name IS NOT NULL
    GROUP BY ALL
)
SELECT station_id, coordinates, station_name, coalesce(stations.city_id, season.city_id) AS city_id,
       coalesce(stations.trip_count, 0) + coalesce(season.trip_count, 0) AS trip_count,
       CASE WHEN stations.city_id IS NULL THEN 'inserted' WHEN season.city_id IS NULL THEN 'kept' ELSE 'updated' END
           AS change
FROM stations
FULL JOIN season USING (station_id, coordinates, station_name)
