WITH priced AS (
    SELECT *, (SELECT arg_max(price_per_litre, price_date) FROM fuel_prices WHERE price_date <= plan_date) AS price
    FROM scheduled_hours
)
SELECT city_id, region, plan_date, min(t) AS first_hour, max(t) AS last_hour, count(*) AS working_hours,
       count(*) - count(response_id) AS unanswered_hours, count(*) * 920 / 100 AS pay, price,
       coalesce(sum(km_tenths), 0) / 10 AS total_km,
       sum(round_even(coalesce(km_tenths, 0) * 76 * round(price * 1000) / 1000000, 0)) / 10 AS total_fuel_cost
FROM priced
LEFT JOIN hourly_answers USING (city_id, region, plan_date, t)
GROUP BY ALL
