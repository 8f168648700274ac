WITH sites AS (
    SELECT city_id, depot_id AS site_id, true AS is_depot FROM cities
    UNION
    SELECT city_id, station_id, false FROM stations SEMI JOIN cities USING (city_id)
), times AS (
    SELECT DISTINCT from_id, to_id, duration_s::DECIMAL(18, 1) AS seconds FROM road_legs
), visits AS (
    SELECT city_id, site_id, is_depot, if(site_id = station_id, 0, x.seconds + y.seconds) AS cost
    FROM sites
    JOIN van_stops USING (city_id)
    LEFT JOIN times x ON x.from_id = site_id AND x.to_id = station_id
    LEFT JOIN times y ON y.from_id = station_id AND y.to_id = site_id
    WHERE station_id IS NOT NULL AND t BETWEEN 0 AND 23
)
SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY unreached, total_s, site_id) - 1 AS position
FROM (
    SELECT city_id, site_id, is_depot, count(*) - count(cost) AS unreached, coalesce(sum(cost), 0)::DOUBLE AS total_s
    FROM visits
    GROUP BY ALL
)
