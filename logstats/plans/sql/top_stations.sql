WITH dwell AS (SELECT mobile, station, sum(CASE WHEN flag = '1' THEN -time ELSE time END)::BIGINT AS dwell FROM station_events GROUP BY mobile, station), r AS (SELECT mobile, station, dwell, row_number() OVER (PARTITION BY mobile ORDER BY dwell DESC, station ASC)::INTEGER AS rank FROM dwell)
SELECT * FROM r WHERE rank <= 2
