WITH monthly AS (
    SELECT date_trunc('month', received_at)::DATE AS month, trip_id, city_id,
           struct_pack(*COLUMNS('^(city|start|end)')) AS ride
    FROM trips
    QUALIFY row_number() OVER (PARTITION BY trip_id, month ORDER BY received_at DESC) = 1
), versions AS (
    SELECT *, lag(ride) OVER (PARTITION BY trip_id ORDER BY month) AS earlier FROM monthly
)
SELECT month, city_id, count(*) FILTER (earlier IS NULL) AS new_rides,
       count(*) FILTER (earlier IS NOT NULL AND earlier IS DISTINCT FROM ride) AS corrected_rides,
       count(*) FILTER (earlier IS NOT DISTINCT FROM ride) AS resent_rides
FROM versions
GROUP BY ALL
