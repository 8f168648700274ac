SELECT city_id, week_start,
       row_number() OVER (
           PARTITION BY city_id, week_start
           ORDER BY departures, arrivals, station_id, latitude NULLS FIRST, longitude NULLS FIRST
       ) - 1 AS position,
       station_id, latitude, longitude, departures, arrivals,
       (arrivals > departures)::INT AS net_flow_in, (arrivals < departures)::INT AS net_flow_out
FROM (
    SELECT city_id, week_start, station_id, latitude, longitude,
           count(*) FILTER (side = 'start') AS departures, count(*) FILTER (side = 'end') AS arrivals
    FROM ends
    WHERE week_start IS NOT NULL AND station_id IS NOT NULL
    GROUP BY ALL
)
