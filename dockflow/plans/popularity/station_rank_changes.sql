WITH ranked AS (
    SELECT city_id, week_start, station_id, departures,
           row_number() OVER (PARTITION BY city_id, week_start ORDER BY departures DESC, station_id) - 1 AS position
    FROM weekly_flow
    WHERE departures > 0
)
SELECT a.*, coalesce(b.departures, 0) AS previous_departures, b.position AS previous_position,
       b.position - a.position AS places_gained
FROM ranked a
LEFT JOIN ranked b ON b.city_id = a.city_id AND b.station_id = a.station_id AND b.week_start = a.week_start - 7
