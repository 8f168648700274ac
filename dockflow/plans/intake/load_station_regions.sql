SELECT station_id, region, count(*) AS listings,
       station_id IN (SELECT station_id FROM station_regions GROUP BY 1 HAVING min(region) < max(region))
           AS conflicting,
       station_id IN (SELECT station_id FROM stations) AS known
FROM station_regions
GROUP BY station_id, region
