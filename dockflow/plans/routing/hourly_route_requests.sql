SELECT *, '/trip/v1/driving/' || waypoints || '?roundtrip=false&source=first&destination=last' AS request
FROM (
    SELECT s.city_id, region, plan_date, t, count(*) AS stops,
           any_value(depot_lon_lat) || ';' || string_agg(coordinates, ';' ORDER BY stop_id) AS waypoints
    FROM van_stops s
    JOIN depots USING (city_id)
    JOIN entries USING (station_id)
    WHERE t BETWEEN 0 AND 23
    GROUP BY ALL
)
