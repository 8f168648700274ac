WITH RECURSIVE reach AS (
    SELECT station_id, station_id AS other FROM entries
    UNION
    SELECT station_id, to_id FROM reach JOIN entry_distances ON from_id = other AND km <= 0.05
)
SELECT station_id, min(other) AS site_id, count(*) AS site_size FROM reach GROUP BY ALL
