WITH changes AS (
    SELECT city_id, station_id, day, hour, sum(change) AS change FROM timed_ends GROUP BY ALL
), levels AS (
    SELECT city_id, station_id, day, hour,
           5 + sum(coalesce(change, 0)) OVER (PARTITION BY city_id, station_id, day ORDER BY hour)::BIGINT AS stock
    FROM (SELECT DISTINCT city_id, station_id, day, unnest(range(24)) AS hour FROM changes)
    LEFT JOIN changes USING (city_id, station_id, day, hour)
)
SELECT city_id, station_id, day, least(min(stock), 5) AS lowest, greatest(max(stock), 5) AS highest,
       arg_max(stock, hour) AS closing, (min(hour) FILTER (stock < 0))::INT AS first_short_hour,
       (count(*) FILTER (stock < 0))::INT AS short_hours, 5 - least(min(stock), 5) AS bikes_needed
FROM levels
GROUP BY ALL
