SELECT city_id, week_start, region, station_id, net_add,
       list_transform(range(24), lambda h: if(h = 0, 5, 0)::DOUBLE) AS ini_bikes
FROM day_profiles
JOIN (SELECT DISTINCT * FROM station_regions) USING (station_id)
