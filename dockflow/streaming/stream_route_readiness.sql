SELECT city_id, region, plan_date, t, stops, count(response_id) AS attempts,
       min(received_at) FILTER (good_trip) AS ready_at,
       CASE WHEN bool_or(good_trip) THEN 'ready' WHEN count(response_id) > 0 THEN 'failed' ELSE 'waiting' END AS status
FROM (
    SELECT city_id, region, plan_date, t, count(*) AS stops
    FROM van_stops
    WHERE station_id IS NOT NULL AND t BETWEEN 0 AND 23
    GROUP BY ALL
)
LEFT JOIN (SELECT * FROM answers WHERE kind = 'hourly') USING (city_id, region, plan_date, t)
GROUP BY ALL
