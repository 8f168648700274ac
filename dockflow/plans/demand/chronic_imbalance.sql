WITH marked AS (
    SELECT *, (lag(week_start) OVER w = week_start - 7 AND sign(lag(net_add) OVER w) = sign(net_add)) IS NOT TRUE
           AS begins
    FROM weekly_flow
    WINDOW w AS (PARTITION BY city_id, station_id ORDER BY week_start)
), runs AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY city_id, station_id ORDER BY week_start) AS run FROM marked
)
SELECT city_id, station_id, min(week_start) AS first_week, max(week_start) AS last_week,
       if(sum(net_add) > 0, 'gain', 'loss') AS direction, count(*) AS weeks, sum(net_add)::BIGINT AS net_bikes
FROM runs
WHERE net_add <> 0
GROUP BY city_id, station_id, run
HAVING count(*) >= 3
