SELECT trip_id, received_at, start_lat AS start_latitude, start_lon AS start_longitude,
       end_lat AS end_latitude, end_lon AS end_longitude, start_lon_lat, end_lon_lat,
       printed[2] || ',' || printed[1] AS start_lat_lon, printed[4] || ',' || printed[3] AS end_lat_lon,
       isodow(started_at)::INT - 1 AS start_weekday, week(started_at)::INT AS start_week,
       day(started_at)::INT AS start_day, hour(started_at)::INT AS start_hour,
       isodow(ended_at)::INT - 1 AS end_weekday, week(ended_at)::INT AS end_week,
       day(ended_at)::INT AS end_day, hour(ended_at)::INT AS end_hour
FROM rides
