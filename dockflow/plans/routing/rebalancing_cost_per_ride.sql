WITH items AS (
    SELECT city_id, week_start, 1 AS ride, 0 AS van_hour, 0 AS fuel_tenths FROM rides WHERE week_start IS NOT NULL
    UNION ALL
    SELECT city_id, date_trunc('week', plan_date)::DATE, 0, 1, round_even(coalesce(km_tenths, 0) * 76 * 120 / 100000, 0)
    FROM scheduled_hours
    LEFT JOIN hourly_answers USING (city_id, region, plan_date, t)
)
SELECT city_id, week_start, sum(ride)::BIGINT AS rides, sum(van_hour)::BIGINT AS van_hours,
       sum(van_hour) * 92 / 10 AS pay, sum(fuel_tenths) / 10 AS fuel_cost,
       (sum(van_hour) * 92 + sum(fuel_tenths)) / 10 / nullif(sum(ride), 0) AS cost_per_ride
FROM items
GROUP BY ALL
