WITH dwell AS (SELECT mobile, station, sum(CASE WHEN flag = '1' THEN -time ELSE time END)::BIGINT AS dwell FROM station_events GROUP BY mobile, station)
SELECT d.mobile, d.station, d.dwell, s.lon, s.lat FROM dwell d JOIN base_stations s USING (station)
