SELECT city_id, coalesce(region, 0) AS region, date_trunc('hour', seen_at) - to_hours(hours_in) AS span_start,
       count(*) FILTER (side = 'start') AS departures, count(*) FILTER (side = 'end') AS arrivals,
       sum(change)::BIGINT AS net_add
FROM (SELECT *, unnest(range(3)) AS hours_in FROM timed_ends)
LEFT JOIN (SELECT station_id, min(region) AS region FROM station_regions GROUP BY ALL) USING (station_id)
GROUP BY ALL
