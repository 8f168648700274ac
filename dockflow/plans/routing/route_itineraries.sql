WITH drives AS (
    SELECT response_id, list_no, unnest(range(visit_no)) AS leg, doc FROM answered_visits
), figures AS (
    SELECT response_id, list_no, leg,
           try_cast((doc -> ('$.trips[0].legs[' || leg || '].distance'))::VARCHAR AS DOUBLE) AS metres,
           try_cast((doc -> ('$.trips[0].legs[' || leg || '].duration'))::VARCHAR AS DECIMAL(18, 6)) AS seconds
    FROM drives
), totals AS (
    SELECT response_id, list_no, last(metres ORDER BY leg) AS leg_m,
           CASE WHEN count(seconds) = count(*) THEN sum(seconds)::DOUBLE END AS elapsed_s
    FROM figures
    GROUP BY ALL
)
SELECT response_id, list_no, city_id, region, plan_date, t, visit_no, station_id, station_name, leg_m, elapsed_s
FROM answered_visits
LEFT JOIN station_names USING (station_id)
LEFT JOIN totals USING (response_id, list_no)
