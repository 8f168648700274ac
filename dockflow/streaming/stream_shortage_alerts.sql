SELECT city_id, station_id, day, min(seen_at) AS alert_at, min(stock) AS lowest
FROM (
    SELECT *, 5 + sum(change) OVER (PARTITION BY city_id, station_id, day ORDER BY seen_at)::BIGINT AS stock
    FROM timed_ends
)
WHERE stock < 0
GROUP BY ALL
