WITH mentions AS (
    SELECT station_id, side AS kind FROM ends
    UNION ALL SELECT station_id, 'stop' FROM van_stops
    UNION ALL SELECT station_id, 'dictionary' FROM stations
    UNION ALL SELECT station_id, 'region' FROM (SELECT DISTINCT * FROM station_regions)
), counts AS (
    SELECT station_id, count(*) FILTER (kind = 'start') AS departures, count(*) FILTER (kind = 'end') AS arrivals,
           count(*) FILTER (kind = 'stop') AS scheduled_stops,
           count(*) FILTER (kind = 'dictionary') AS dictionary_rows, count(*) FILTER (kind = 'region') AS regions
    FROM mentions
    WHERE station_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, list_filter([
           CASE WHEN dictionary_rows = 0 THEN 'not_in_dictionary' END,
           CASE WHEN regions = 0 THEN 'no_region' WHEN regions > 1 THEN 'several_regions' END,
           CASE WHEN departures > 0 THEN NULL WHEN arrivals > 0 THEN 'arrival_only' ELSE 'idle' END
       ], lambda finding: finding IS NOT NULL) AS findings
FROM counts
