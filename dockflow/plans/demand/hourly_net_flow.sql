SELECT city_id, week_start, station_id, hour, departures, arrivals, net_add FROM hourly_flow
