SELECT stop_id, s.city_id, region, plan_date, t, station_id, station_name, latitude, longitude,
       row_number() OVER (PARTITION BY s.city_id, region, plan_date, t ORDER BY stop_id)::INT AS stop_seq,
       count(*) OVER (PARTITION BY s.city_id, region, plan_date, t) AS stops_in_hour
FROM van_stops s
JOIN entries USING (station_id)
WHERE t BETWEEN 11 AND 22
