SELECT city_id, week_start, station_id, hour, count(*) FILTER (side = 'start') AS departures,
       count(*) FILTER (side = 'end') AS arrivals, sum(change)::BIGINT AS net_add
FROM (SELECT DISTINCT * FROM timed_ends)
SEMI JOIN latest_trips USING (trip_id, received_at)
WHERE week_start IS NOT NULL
GROUP BY ALL
