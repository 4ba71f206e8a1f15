WITH msgs AS (SELECT * FROM topic_messages WHERE topic = 'words' AND value IS NOT NULL),
toks AS (SELECT msg_partition, "offset", ts,
                CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END AS t FROM msgs),
words AS (SELECT msg_partition, "offset", ts, u.pos - 1 AS pos, u.word FROM toks, LATERAL (SELECT unnest(t) AS word, generate_subscripts(t, 1) AS pos) u)
SELECT make_timestamp((floor(epoch_us(ts) / 5000000) * 5000000)::BIGINT) AS window_start,
       make_timestamp((floor(epoch_us(ts) / 5000000) * 5000000 + 5000000)::BIGINT) AS window_end,
       word, count(*)::BIGINT AS count FROM words GROUP BY 1, 2, 3
