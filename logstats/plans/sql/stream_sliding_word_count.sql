WITH msgs AS (SELECT * FROM topic_messages WHERE topic = 'words' AND value IS NOT NULL),
toks AS (SELECT msg_partition, "offset", ts,
                CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END AS t FROM msgs),
words AS (SELECT msg_partition, "offset", ts, u.pos - 1 AS pos, u.word FROM toks, LATERAL (SELECT unnest(t) AS word, generate_subscripts(t, 1) AS pos) u), s1 AS (SELECT word, epoch_us(ts) AS t, (floor((epoch_us(ts) - 5000000) / 10000000) * 10000000 + 5000000)::BIGINT AS s FROM words),
w AS (SELECT word, s FROM s1 UNION ALL SELECT word, s - 10000000 AS s FROM s1 WHERE t < s + 5000000)
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 15000000) AS window_end, word, count(*)::BIGINT AS count FROM w GROUP BY 1, 2, 3
