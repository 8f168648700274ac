WITH RECURSIVE links AS (
    SELECT DISTINCT (city_id, week_start) AS graph, start_station_id AS a, end_station_id AS b, city_id, week_start
    FROM rides
    WHERE week_start IS NOT NULL AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL
), reach AS (
    SELECT graph, city_id, week_start, unnest([a, b]) AS origin, unnest([a, b]) AS goal FROM links
    UNION
    SELECT r.graph, r.city_id, r.week_start, origin, b FROM reach r JOIN links l ON l.graph = r.graph AND a = goal
), members AS (
    SELECT x.graph, x.city_id, x.week_start, x.origin AS station_id, min(x.goal) AS group_id, count(*) AS group_size
    FROM reach x
    JOIN reach y ON y.graph = x.graph AND y.origin = x.goal AND y.goal = x.origin
    GROUP BY ALL
), crossings AS (
    SELECT l.graph, x.group_id AS left_group, y.group_id AS entered_group
    FROM links l
    JOIN members x ON x.graph = l.graph AND x.station_id = a
    JOIN members y ON y.graph = l.graph AND y.station_id = b
    WHERE x.group_id <> y.group_id
)
SELECT city_id, week_start, station_id, group_id, group_size,
       ['closed', 'source', 'sink', 'through'][
           1 + (EXISTS (FROM crossings c WHERE c.graph = m.graph AND left_group = group_id))::INT
           + 2 * (EXISTS (FROM crossings c WHERE c.graph = m.graph AND entered_group = group_id))::INT
       ] AS role
FROM members m
