SELECT week_start, ['region', 'city', NULL, 'all'][grouping(city_id, region) + 1] AS level, city_id, region,
       count(*) AS stations, sum(departures)::BIGINT AS departures, sum(arrivals)::BIGINT AS arrivals,
       sum(greatest(net_add, 0))::BIGINT AS surplus, -sum(least(net_add, 0))::BIGINT AS deficit
FROM (
    SELECT *, (SELECT coalesce(min(region), 0) FROM station_regions r WHERE r.station_id = w.station_id) AS region
    FROM weekly_flow w
)
GROUP BY week_start, ROLLUP (city_id, region)
