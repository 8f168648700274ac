SELECT city_id, date_trunc('month', received_at)::DATE AS month, count(*) AS records,
       count(*) - count(DISTINCT record) AS exact_repeats,
       count(*) FILTER (received_at < last_received) AS superseded,
       count(*) FILTER (started_at IS NULL OR ended_at IS NULL) AS missing_time,
       count(*) FILTER (start_station_id IS NULL OR end_station_id IS NULL) AS missing_station,
       count(*) FILTER (
           start_station_latitude + start_station_longitude + end_station_latitude + end_station_longitude IS NULL
           OR (start_station_latitude = 0 AND start_station_longitude = 0)
           OR (end_station_latitude = 0 AND end_station_longitude = 0)
       ) AS bad_position,
       count(*) FILTER (ended_at <= started_at) AS not_forward,
       count(*) FILTER (ended_at > started_at + INTERVAL 24 HOUR) AS over_a_day,
       count(*) FILTER (received_at > ended_at + INTERVAL 1 HOUR) AS late
FROM (SELECT *, trips AS record, max(received_at) OVER (PARTITION BY trip_id) AS last_received FROM trips)
GROUP BY ALL
