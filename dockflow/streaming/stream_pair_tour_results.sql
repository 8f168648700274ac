SELECT response_id, received_at::DATE AS run_date, city_id, a_id, b_id,
       round_even(round(trip_m * 1000) / 10000, 0) / 100 AS km,
       round_even(round(trip_s * 1000) / 600, 0) / 100 AS minutes,
       try_cast((doc -> '$.waypoints[1].waypoint_index')::VARCHAR AS INT) AS a_position,
       try_cast((doc -> '$.waypoints[2].waypoint_index')::VARCHAR AS INT) AS b_position
FROM answers
WHERE kind = 'pair' AND good_trip
