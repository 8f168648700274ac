WITH pairs AS (
    SELECT city_id, least(start_station_id, end_station_id) AS a_id, greatest(start_station_id, end_station_id) AS b_id,
           count(*) FILTER (start_station_id < end_station_id) AS a_to_b,
           count(*) FILTER (start_station_id > end_station_id) AS b_to_a
    FROM trips
    WHERE start_station_id <> end_station_id
    GROUP BY ALL
)
SELECT *, a_to_b - b_to_a AS net_to_b, abs(a_to_b - b_to_a) / (a_to_b + b_to_a) AS one_way_share,
       row_number() OVER (PARTITION BY city_id ORDER BY abs(a_to_b - b_to_a) DESC, a_id, b_id) - 1 AS position
FROM pairs
