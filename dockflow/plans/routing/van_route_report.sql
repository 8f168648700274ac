WITH itineraries AS (
    SELECT response_id, string_agg(station_name, '|' ORDER BY visit_no NULLS LAST, list_no) AS listed
    FROM answered_visits
    JOIN station_names USING (station_id)
    GROUP BY ALL
)
SELECT city_id, region, plan_date, t, stops, km_tenths / 10 AS km, trunc(trip_s / 60)::BIGINT AS minutes,
       round_even(km_tenths * 76 * 120 / 100000, 0) / 10 AS fuel_cost,
       CASE WHEN response_id IS NOT NULL THEN coalesce(listed, '') END AS itinerary
FROM scheduled_hours
LEFT JOIN hourly_answers USING (city_id, region, plan_date, t)
LEFT JOIN itineraries USING (response_id)
