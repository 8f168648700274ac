SELECT city_id, station_id, date_trunc('hour', seen_at) AS hour_start, count(*) FILTER (side = 'start') AS departures,
       count(*) FILTER (side = 'end') AS arrivals, sum(change)::BIGINT AS net_add
FROM timed_ends
GROUP BY ALL
