WITH usual AS (
    SELECT city_id, station_id, coordinates
    FROM ends
    WHERE side = 'start' AND station_id IS NOT NULL AND latitude + longitude IS NOT NULL
    GROUP BY city_id, station_id, coordinates
    QUALIFY row_number() OVER (PARTITION BY city_id, station_id ORDER BY count(*) DESC, coordinates) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY coordinates, station_id) AS n FROM usual
), pairs AS (
    SELECT city_id, depot_id, row_number() OVER (PARTITION BY city_id ORDER BY a.n, b.n) - 1 AS pair_id,
           a.station_id AS a_id, b.station_id AS b_id
    FROM cities
    JOIN numbered a USING (city_id)
    JOIN numbered b USING (city_id)
    WHERE a.n < b.n
), best AS (
    SELECT city_id, pair_id, first_id,
           (x.metres + y.metres + z.metres)::DOUBLE AS total_m, x.seconds + y.seconds + z.seconds AS total_s
    FROM (SELECT *, unnest([a_id, b_id]) AS first_id, unnest([b_id, a_id]) AS second_id FROM pairs)
    JOIN drivable x ON x.from_id = depot_id AND x.to_id = first_id
    JOIN drivable y ON y.from_id = first_id AND y.to_id = second_id
    JOIN drivable z ON z.from_id = second_id AND z.to_id = depot_id
    QUALIFY row_number() OVER (PARTITION BY city_id, pair_id ORDER BY total_s, first_id) = 1
)
SELECT city_id, pair_id, a_id, b_id, round_even(round(total_m * 10) / 100, 0) / 100 AS km,
       round_even((total_s * 10)::DOUBLE / 6, 0) / 100 AS minutes,
       1 + (first_id = b_id)::INT AS a_position, 1 + (first_id = a_id)::INT AS b_position
FROM pairs
LEFT JOIN best USING (city_id, pair_id)
