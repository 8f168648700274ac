WITH daily AS (
    SELECT station_id, day, station_name, latitude, longitude
    FROM timed_ends
    WHERE station_name IS NOT NULL AND latitude + longitude IS NOT NULL
    GROUP BY station_id, day, station_name, latitude, longitude
    QUALIFY row_number() OVER (
        PARTITION BY station_id, day ORDER BY count(*) DESC, station_name, latitude, longitude
    ) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY day)
              - row_number() OVER (PARTITION BY station_id, station_name, latitude, longitude ORDER BY day) AS run
    FROM daily
)
SELECT station_id, row_number() OVER w::INT AS version, station_name, latitude, longitude,
       min(day) AS valid_from, lead(min(day)) OVER w AS valid_to, count(*) AS days_seen
FROM runs
GROUP BY station_id, station_name, latitude, longitude, run
WINDOW w AS (PARTITION BY station_id ORDER BY min(day))
