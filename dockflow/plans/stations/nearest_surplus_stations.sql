SELECT city_id, week_start, a.station_id,
       row_number() OVER (PARTITION BY city_id, week_start, a.station_id ORDER BY km, to_id)::INT - 1 AS position,
       to_id AS donor_id, km, -a.net_add AS deficit, b.net_add AS surplus
FROM weekly_flow a
JOIN weekly_flow b USING (city_id, week_start)
JOIN entry_distances ON from_id = a.station_id AND to_id = b.station_id
WHERE a.net_add < 0 AND b.net_add > 0
QUALIFY position < 3
