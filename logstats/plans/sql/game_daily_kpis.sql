WITH gf AS (SELECT string_split(value, '|') AS f FROM game_lines),
gm AS (SELECT f[1] AS event_type, f[3] AS ip, f[4] AS account,
              regexp_extract(f[2], '^([0-9]{4})年([0-9]{1,2})月([0-9]{1,2})日,[^,]*,([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', ['y','mo','d','h','mi','s']) AS p
       FROM gf WHERE len(f) >= 4 AND regexp_full_match(f[2], '[0-9]{4}年[0-9]{1,2}月[0-9]{1,2}日,[^,]*,[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')),
ev AS (SELECT event_type, ip, account,
              TRY_CAST(p.y || '-' || lpad(p.mo, 2, '0') || '-' || lpad(p.d, 2, '0') || ' ' || lpad(p.h, 2, '0') || ':' || lpad(p.mi, 2, '0') || ':' || lpad(p.s, 2, '0') AS TIMESTAMP) AS event_time
       FROM gm),
events AS (SELECT *, event_time::DATE AS day FROM ev WHERE event_time IS NOT NULL), reg AS (SELECT day, account, count(*) AS n FROM events WHERE event_type = '1' GROUP BY day, account),
logins AS (SELECT DISTINCT day, account FROM events WHERE event_type = '2'),
alldays AS (SELECT DISTINCT day FROM events),
daily AS (SELECT day, count_if(event_type = '1')::BIGINT AS dnu, count(DISTINCT CASE WHEN event_type IN ('1', '2') THEN account END)::BIGINT AS dau FROM events GROUP BY day)
SELECT daily.day, dnu, dau, CASE WHEN a.cohort > 0 THEN a.returned::DOUBLE / a.cohort END AS d1rr, CASE WHEN b.cohort > 0 THEN b.returned::DOUBLE / b.cohort END AS d7rr
FROM daily JOIN (SELECT d.day, coalesce((SELECT sum(n) FROM reg r WHERE r.day = d.day - INTERVAL 1 DAY), 0)::BIGINT AS cohort,
          coalesce((SELECT sum(r.n) FROM reg r JOIN logins l ON l.account = r.account AND l.day = d.day
                    WHERE r.day = d.day - INTERVAL 1 DAY), 0)::BIGINT AS returned FROM alldays d) a ON a.day = daily.day JOIN (SELECT d.day, coalesce((SELECT sum(n) FROM reg r WHERE r.day = d.day - INTERVAL 7 DAY), 0)::BIGINT AS cohort,
          coalesce((SELECT sum(r.n) FROM reg r JOIN logins l ON l.account = r.account AND l.day = d.day
                    WHERE r.day = d.day - INTERVAL 7 DAY), 0)::BIGINT AS returned FROM alldays d) b ON b.day = daily.day
