SELECT trip_id, city_id, received_at, started_at, ended_at,
       start_station_id, start_station_name, start_station_latitude, start_station_longitude,
       end_station_id, end_station_name, end_station_latitude, end_station_longitude
FROM latest_trips
