WITH gf AS (SELECT string_split(value, '|') AS f FROM game_lines),
gm AS (SELECT f[1] AS event_type, f[3] AS ip, f[4] AS account,
              regexp_extract(f[2], '^([0-9]{4})年([0-9]{1,2})月([0-9]{1,2})日,[^,]*,([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', ['y','mo','d','h','mi','s']) AS p
       FROM gf WHERE len(f) >= 4 AND regexp_full_match(f[2], '[0-9]{4}年[0-9]{1,2}月[0-9]{1,2}日,[^,]*,[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')),
ev AS (SELECT event_type, ip, account,
              TRY_CAST(p.y || '-' || lpad(p.mo, 2, '0') || '-' || lpad(p.d, 2, '0') || ' ' || lpad(p.h, 2, '0') || ':' || lpad(p.mi, 2, '0') || ':' || lpad(p.s, 2, '0') AS TIMESTAMP) AS event_time
       FROM gm),
events AS (SELECT *, event_time::DATE AS day FROM ev WHERE event_time IS NOT NULL)
SELECT day, count(DISTINCT CASE WHEN event_type IN ('1', '2') THEN account END)::BIGINT AS active_users FROM events GROUP BY day
