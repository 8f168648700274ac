WITH lists AS (
    SELECT city_id, region, plan_date, t, depot_id, list(station_id ORDER BY stop_id) AS ids
    FROM van_stops
    JOIN cities USING (city_id)
    WHERE station_id IS NOT NULL AND t BETWEEN 0 AND 23
    GROUP BY ALL
), totals AS (
    SELECT city_id, region, plan_date, t, count(*) AS legs,
           count(*) FILTER (from_id <> to_id AND seconds IS NULL) AS missing_legs,
           coalesce(sum(metres) FILTER (from_id <> to_id), 0)::DOUBLE AS distance_m,
           coalesce(sum(seconds) FILTER (from_id <> to_id), 0)::DOUBLE AS duration_s
    FROM (SELECT *, unnest([depot_id] || ids) AS from_id, unnest(ids || [depot_id]) AS to_id FROM lists)
    LEFT JOIN drivable USING (from_id, to_id)
    GROUP BY ALL
)
SELECT *, CASE WHEN duration_s > 3600 THEN true WHEN missing_legs = 0 THEN false END AS overruns FROM totals
