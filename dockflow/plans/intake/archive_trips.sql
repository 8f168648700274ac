SELECT city_id, week_start, started_at::DATE AS day, count(*) AS trips
FROM rides
GROUP BY ALL
