SELECT DISTINCT trip_id, received_at, city_id,
       CASE WHEN started_at IS NULL OR ended_at IS NULL THEN 'missing_time'
            WHEN start_station_id IS NULL OR end_station_id IS NULL THEN 'missing_station'
            WHEN ended_at < started_at THEN 'ends_before_start'
            ELSE 'ok' END AS status,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_s
FROM trips
