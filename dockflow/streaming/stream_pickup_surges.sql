WITH pickups AS (
    SELECT city_id, station_id, seen_at,
           seen_at > lag(seen_at) OVER (PARTITION BY city_id, station_id ORDER BY seen_at) + INTERVAL 10 MINUTE
               AS after_gap
    FROM timed_ends
    WHERE side = 'start'
)
SELECT city_id, station_id, min(seen_at) AS first_at, max(seen_at) AS last_at, count(*) AS pickups
FROM (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY city_id, station_id ORDER BY seen_at) AS burst
    FROM pickups
)
GROUP BY city_id, station_id, burst
HAVING count(*) >= 5
