SELECT station, (TIMESTAMP '1970-01-01' + to_seconds(time))::DATE AS day, count(DISTINCT mobile)::BIGINT AS visitors FROM station_events GROUP BY 1, 2
