WITH RECURSIVE links AS (
    SELECT DISTINCT city_id, week_start,
           unnest([start_station_id, end_station_id]) AS other, unnest([end_station_id, start_station_id]) AS onward
    FROM rides
    WHERE week_start IS NOT NULL AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL
), reach AS (
    SELECT city_id, week_start, other AS station_id, other FROM links
    UNION
    SELECT city_id, week_start, station_id, onward FROM reach JOIN links USING (city_id, week_start, other)
)
SELECT city_id, week_start, station_id, min(other) AS island_id, count(*) AS island_size FROM reach GROUP BY ALL
