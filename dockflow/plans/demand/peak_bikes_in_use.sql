WITH counted AS (
    SELECT city_id, started_at, ended_at FROM latest_trips WHERE ended_at > started_at
), levels AS (
    SELECT *, sum(change) OVER (PARTITION BY city_id ORDER BY moment)::BIGINT AS under_way
    FROM (SELECT city_id, started_at AS moment, 1 AS change FROM counted
          UNION ALL SELECT city_id, ended_at, -1 FROM counted)
)
SELECT city_id, moment::DATE AS day, count(*) AS rides, max(under_way) AS peak_bikes,
       first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM levels
WHERE change = 1
GROUP BY ALL
