WITH flows AS (
    SELECT city_id, week_start, station_id, latitude, longitude, string_split(coordinates, ',') AS printed,
           count(*) FILTER (side = 'start') AS departures, count(*) FILTER (side = 'end') AS arrivals
    FROM ends
    WHERE week_start IS NOT NULL AND station_id IS NOT NULL
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (
               ORDER BY departures, arrivals, station_id, latitude NULLS FIRST, longitude NULLS FIRST
           ) AS n
    FROM flows
)
SELECT city_id, week_start, count(*) AS stations,
       concat(
           'Latitude: [', string_agg(printed[2], ' ' ORDER BY n),
           E'\n]\nLongitude: [', string_agg(printed[1], ' ' ORDER BY n),
           E'\n]\nnet_flow_in: [', string_agg((arrivals > departures)::INT, ' ' ORDER BY n),
           E'\n]\nnet_flow_out: [', string_agg((arrivals < departures)::INT, ' ' ORDER BY n),
           E'\n]\nstation_id: [', string_agg(station_id, ' ' ORDER BY n), E'\n]'
       ) AS document
FROM numbered
GROUP BY ALL
