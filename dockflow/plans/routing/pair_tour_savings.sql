WITH reachable AS (
    SELECT DISTINCT city_id, station_id, x.seconds AS out_s, y.seconds AS home_s
    FROM stations
    JOIN cities USING (city_id)
    JOIN drivable x ON x.from_id = depot_id AND x.to_id = station_id
    JOIN drivable y ON y.from_id = station_id AND y.to_id = depot_id
), tours AS (
    SELECT city_id, a.station_id, b.station_id AS partner_id, a.out_s + a.home_s + b.out_s + b.home_s AS apart,
           least(a.out_s + x.seconds + b.home_s, b.out_s + y.seconds + a.home_s) AS together
    FROM reachable a
    JOIN reachable b USING (city_id)
    LEFT JOIN drivable x ON x.from_id = a.station_id AND x.to_id = b.station_id
    LEFT JOIN drivable y ON y.from_id = b.station_id AND y.to_id = a.station_id
    WHERE a.station_id <> b.station_id
)
SELECT city_id, station_id,
       row_number() OVER (PARTITION BY city_id, station_id ORDER BY apart - together DESC, partner_id)::INT - 1
           AS position,
       partner_id, apart::DOUBLE AS separate_s, together::DOUBLE AS shared_s, (apart - together)::DOUBLE AS saving_s
FROM tours
WHERE together IS NOT NULL
QUALIFY position < 3
