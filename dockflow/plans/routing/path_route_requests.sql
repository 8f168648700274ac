SELECT '/route/v1/driving/' || start_lon_lat || ';' || end_lon_lat || '?overview=false' AS request, count(*) AS trips
FROM rides
WHERE start_lat + start_lon + end_lat + end_lon IS NOT NULL
GROUP BY ALL
