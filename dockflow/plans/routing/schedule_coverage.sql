WITH schedules AS (
    SELECT DISTINCT city_id, region, plan_date, date_trunc('week', plan_date)::DATE AS week_start FROM van_stops
), visits AS (
    SELECT DISTINCT city_id, region, plan_date, station_id, t, true AS visited
    FROM van_stops
    WHERE station_id IS NOT NULL AND t BETWEEN 0 AND 23
), needs AS (
    SELECT DISTINCT city_id, region, plan_date, station_id, hour AS t, abs(net_add) AS bikes
    FROM schedules
    JOIN hourly_flow USING (city_id, week_start)
    JOIN station_regions USING (station_id, region)
    WHERE abs(net_add) >= 2
), compared AS (
    SELECT * FROM visits FULL JOIN needs USING (city_id, region, plan_date, station_id, t)
)
SELECT city_id, region, plan_date, count(bikes) FILTER (visited) AS covered,
       count(bikes) FILTER (visited IS NULL) AS missed, count(visited) FILTER (bikes IS NULL) AS needless,
       coalesce(sum(bikes) FILTER (visited IS NULL), 0)::BIGINT AS missed_bikes
FROM schedules
LEFT JOIN compared USING (city_id, region, plan_date)
GROUP BY ALL
