SELECT selection, trip_id, city_id, started_at, ended_at, start_station_id, end_station_id
FROM (
    SELECT 'week' AS selection, * FROM trips WHERE week(started_at) = 47
    UNION ALL SELECT 'year_week', * FROM trips WHERE isoyear(started_at) = 2020 AND week(started_at) = 53
    UNION ALL SELECT 'day', * FROM trips WHERE day(started_at) = 2
    UNION ALL SELECT 'date', * FROM trips WHERE started_at::DATE = DATE '2020-12-02'
    UNION ALL SELECT 'pickup_hour', * FROM trips WHERE hour(started_at) = 16
    UNION ALL SELECT 'dropoff_hour', * FROM trips WHERE hour(ended_at) = 16
)
