WITH homes AS (
    SELECT station_id, min(region) AS region FROM station_regions GROUP BY ALL
), counts AS (
    SELECT city_id, week_start, coalesce(a.region, 0) AS from_region, coalesce(b.region, 0) AS to_region,
           count(*) AS trips
    FROM rides
    LEFT JOIN homes a ON a.station_id = start_station_id
    LEFT JOIN homes b ON b.station_id = end_station_id
    WHERE week_start IS NOT NULL AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL
    GROUP BY ALL
)
SELECT a.*, a.trips - coalesce(back.trips, 0) AS net_trips
FROM counts a
LEFT JOIN counts back
    ON (back.city_id, back.week_start, back.to_region, back.from_region)
     = (a.city_id, a.week_start, a.from_region, a.to_region)
