WITH events AS (SELECT DISTINCT mobile, station, time, flag = '1' AS enters FROM station_events),
steps AS (SELECT *, lead(time) OVER w AS leave_time, lead(enters) OVER w AS enters_again FROM events
          WINDOW w AS (PARTITION BY mobile, station ORDER BY time, enters))
SELECT mobile, station, time AS enter_time, leave_time, leave_time - time AS seconds FROM steps WHERE enters AND NOT enters_again
