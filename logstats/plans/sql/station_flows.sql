WITH enters AS (SELECT DISTINCT mobile, time, station FROM station_events WHERE flag = '1'),
steps AS (SELECT mobile, station, lag(station) OVER (PARTITION BY mobile ORDER BY time, station) AS before FROM enters)
SELECT before AS from_station, station AS to_station, count(*)::BIGINT AS moves, count(DISTINCT mobile)::BIGINT AS subscribers
FROM steps WHERE before <> station GROUP BY 1, 2
