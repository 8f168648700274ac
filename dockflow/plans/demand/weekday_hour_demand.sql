WITH counts AS (
    SELECT city_id, station_id, day, isodow(day)::INT - 1 AS weekday, hour, count(*) AS n
    FROM timed_ends
    WHERE side = 'start'
    GROUP BY ALL
), calendar AS (
    SELECT city_id, day, isodow(day)::INT - 1 AS weekday
    FROM (SELECT city_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
          FROM counts GROUP BY city_id)
)
SELECT city_id, station_id, weekday, hour, count(*) AS days, avg(coalesce(n, 0)) AS mean_departures,
       stddev_pop(coalesce(n, 0)) AS sd_departures, max(n) AS peak_departures
FROM (SELECT DISTINCT city_id, station_id, weekday, hour FROM counts)
JOIN calendar USING (city_id, weekday)
LEFT JOIN counts USING (city_id, station_id, weekday, hour, day)
GROUP BY ALL
