WITH legs AS (
    SELECT from_id, to_id,
           CASE WHEN from_id = to_id THEN 'self' WHEN distance_m + duration_s IS NULL THEN 'blank' ELSE 'ok' END
               AS status,
           distance_m, duration_s, count(*) AS copies
    FROM road_legs
    GROUP BY ALL
)
SELECT a.from_id, a.to_id, a.status,
       CASE a.status WHEN 'self' THEN 0 WHEN 'ok' THEN a.distance_m END AS distance_m,
       CASE a.status WHEN 'self' THEN 0 WHEN 'ok' THEN a.duration_s END AS duration_s,
       a.copies, coalesce(back.status <> 'blank', false) AS has_return
FROM legs a
LEFT JOIN legs back ON back.from_id = a.to_id AND back.to_id = a.from_id
