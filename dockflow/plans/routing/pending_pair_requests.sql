SELECT a.station_id AS a_id, b.station_id AS b_id, a.city_id, count(r.response_id) AS attempts,
       concat('/trip/v1/driving/', depot_lon_lat, ';', a.coordinates, ';', b.coordinates, '?source=first') AS request
FROM entries a
JOIN depots USING (city_id)
JOIN entries b ON b.city_id = a.city_id AND a.station_id < b.station_id
LEFT JOIN answers r
    ON r.kind = 'pair' AND least(r.a_id, r.b_id) = a.station_id AND greatest(r.a_id, r.b_id) = b.station_id
GROUP BY ALL
HAVING count(*) FILTER (r.good_trip) = 0
