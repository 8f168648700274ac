SELECT city_id, week_start, station_id,
       n[1] AS h00, n[2] AS h01, n[3] AS h02, n[4] AS h03, n[5] AS h04, n[6] AS h05,
       n[7] AS h06, n[8] AS h07, n[9] AS h08, n[10] AS h09, n[11] AS h10, n[12] AS h11,
       n[13] AS h12, n[14] AS h13, n[15] AS h14, n[16] AS h15, n[17] AS h16, n[18] AS h17,
       n[19] AS h18, n[20] AS h19, n[21] AS h20, n[22] AS h21, n[23] AS h22, n[24] AS h23
FROM (SELECT *, net_add AS n FROM day_profiles)
