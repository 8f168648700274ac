WITH
-- Every trips row with its week, its rounded coordinates and their texts.
rides AS (
    SELECT *,
           date_trunc('week', started_at)::DATE AS week_start,
           round_even(start_station_latitude * 1e5, 0) / 1e5 + 0 AS start_lat,
           round_even(start_station_longitude * 1e5, 0) / 1e5 + 0 AS start_lon,
           round_even(end_station_latitude * 1e5, 0) / 1e5 + 0 AS end_lat,
           round_even(end_station_longitude * 1e5, 0) / 1e5 + 0 AS end_lon,
           list_transform(
               [start_lon, start_lat, end_lon, end_lat],
               lambda x: coalesce(regexp_replace(x::DECIMAL(18, 5)::VARCHAR, '(\.\d+?)0*$', '\1'), 'nan')
           ) AS printed,
           printed[1] || ',' || printed[2] AS start_lon_lat,
           printed[3] || ',' || printed[4] AS end_lon_lat
    FROM trips
),
-- Both ends of every ride.
ends AS (
    SELECT trip_id, received_at, city_id, week_start, 'start' AS side, -1 AS change, started_at AS seen_at,
           start_station_id AS station_id, start_station_name AS station_name, start_lon_lat AS coordinates,
           start_lat AS latitude, start_lon AS longitude,
           start_station_latitude AS raw_latitude, start_station_longitude AS raw_longitude
    FROM rides
    UNION ALL
    SELECT trip_id, received_at, city_id, week_start, 'end', 1, ended_at, end_station_id, end_station_name,
           end_lon_lat, end_lat, end_lon, end_station_latitude, end_station_longitude
    FROM rides
),
timed_ends AS (
    SELECT *, seen_at::DATE AS day, hour(seen_at)::INT AS hour
    FROM ends
    WHERE station_id IS NOT NULL AND seen_at IS NOT NULL
),
hourly_flow AS (
    SELECT city_id, week_start, station_id, hour, count(*) FILTER (side = 'start') AS departures,
           count(*) FILTER (side = 'end') AS arrivals, sum(change)::BIGINT AS net_add
    FROM timed_ends
    WHERE week_start IS NOT NULL
    GROUP BY ALL
),
weekly_flow AS (
    SELECT city_id, week_start, station_id, count(*) FILTER (side = 'start') AS departures,
           count(*) FILTER (side = 'end') AS arrivals, sum(change)::BIGINT AS net_add
    FROM ends
    WHERE week_start IS NOT NULL AND station_id IS NOT NULL
    GROUP BY ALL
),
-- The 24 hours of net flow of every station and week.
day_profiles AS (
    SELECT city_id, week_start, station_id, list(coalesce(net_add, 0) ORDER BY hour) AS net_add
    FROM (SELECT DISTINCT city_id, week_start, station_id, unnest(range(24)) AS hour FROM hourly_flow)
    LEFT JOIN hourly_flow USING (city_id, week_start, station_id, hour)
    GROUP BY ALL
),
latest_trips AS (
    SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC) = 1
),
parsed_stations AS (
    SELECT *,
           try_cast(split_part(coordinates, ',', 1) AS DOUBLE) AS longitude,
           try_cast(split_part(coordinates, ',', 2) AS DOUBLE) AS latitude,
           coalesce(len(string_split(coordinates, ',')) = 2 AND isfinite(longitude + latitude), false) AS located
    FROM stations
),
-- The dictionary row by which a station is located, and the one by which it is named.
entries AS (
    SELECT * FROM parsed_stations
    WHERE located
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY trip_count DESC, station_name, coordinates) = 1
),
station_names AS (
    SELECT station_id, first(station_name ORDER BY trip_count DESC, station_name) AS station_name
    FROM stations
    GROUP BY ALL
),
entry_distances AS (
    SELECT a.station_id AS from_id, b.station_id AS to_id,
           2 * 6371.0088 * asin(least(1, sqrt(sin(radians(b.latitude - a.latitude) / 2) ^ 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * sin(radians(b.longitude - a.longitude) / 2) ^ 2))) AS km
    FROM entries a, entries b
),
depots AS (
    SELECT *, array_to_string(list_transform(
               [depot_longitude, depot_latitude],
               lambda x: regexp_replace(x::VARCHAR::DECIMAL(38, 30)::VARCHAR, '(\.\d+?)0*$', '\1')
           ), ',') AS depot_lon_lat
    FROM cities
),
drivable AS (
    SELECT DISTINCT from_id, to_id, distance_m::DECIMAL(18, 1) AS metres, duration_s::DECIMAL(18, 1) AS seconds
    FROM road_legs
    WHERE distance_m IS NOT NULL AND duration_s IS NOT NULL
),
scheduled_hours AS (
    SELECT city_id, region, plan_date, t, count(*) AS stops
    FROM van_stops
    WHERE t BETWEEN 0 AND 23 AND station_id IN (SELECT station_id FROM stations)
    GROUP BY ALL
),
answers AS (
    SELECT *,
           doc ->> '$.code' AS code,
           try_cast((doc -> '$.trips[0].distance')::VARCHAR AS DOUBLE) AS trip_m,
           try_cast((doc -> '$.trips[0].duration')::VARCHAR AS DOUBLE) AS trip_s,
           try_cast((doc -> '$.routes[0].distance')::VARCHAR AS DOUBLE) AS route_m,
           try_cast((doc -> '$.routes[0].duration')::VARCHAR AS DOUBLE) AS route_s,
           coalesce(code = 'Ok' AND trip_m + trip_s IS NOT NULL, false) AS good_trip,
           coalesce(code = 'Ok' AND route_m + route_s IS NOT NULL, false) AS good_route
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS doc FROM router_responses)
),
-- The answer that stands for each scheduled hour, with its kilometres in tenths.
hourly_answers AS (
    SELECT *, round_even(round(trip_m * 1000) / 100000, 0) AS km_tenths
    FROM answers
    WHERE kind = 'hourly' AND good_trip AND region IS NOT NULL AND plan_date IS NOT NULL AND t IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city_id, region, plan_date, t ORDER BY response_id DESC) = 1
),
answered_visits AS (
    SELECT *, try_cast((doc -> ('$.waypoints[' || list_no || '].waypoint_index'))::VARCHAR AS INT) AS visit_no
    FROM (SELECT *, unnest(station_ids) AS station_id, generate_subscripts(station_ids, 1)::INT AS list_no
          FROM hourly_answers)
)
