SELECT city_id, kind, count(*) AS requests, sum(len(outcomes))::BIGINT AS attempts,
       count(*) FILTER (outcomes[1]) AS first_try,
       count(*) FILTER (NOT outcomes[1] AND list_contains(outcomes, true)) AS recovered,
       count(*) FILTER (NOT list_contains(outcomes, true)) AS unanswered, max(len(outcomes)) AS most_attempts
FROM (
    SELECT city_id, kind, list(good_trip OR good_route ORDER BY response_id) AS outcomes
    FROM answers
    GROUP BY city_id, kind, region, plan_date, t, a_id, b_id
)
GROUP BY ALL
