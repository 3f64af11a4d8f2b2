-- Later-minute bars (first record per symbol and minute) rolled up per symbol and hour.
WITH t AS (SELECT message_id, msg_key, string_split(payload, ' ') AS tok FROM minute_messages WHERE msg_key IS NOT NULL),
n AS (SELECT message_id, msg_key, list_transform(tok, lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(x AS DOUBLE) END) AS v FROM t),
b AS (
  SELECT message_id, msg_key AS symbol,
         CAST(CASE WHEN abs(v[8]) < 1e11 THEN to_timestamp(CAST(floor(v[8] / 60) * 60 AS BIGINT)) END AT TIME ZONE 'UTC' AS TIMESTAMP) AS ts,
         v[11] AS open, v[9] AS high, v[10] AS low, v[14] AS close, v[12] AS volume_base, v[13] AS volume_quote
  FROM n
),
ok AS (
  SELECT * FROM b WHERE ts IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
    AND close IS NOT NULL AND volume_base IS NOT NULL AND volume_quote IS NOT NULL
),
firsts AS (
  SELECT symbol, ts, arg_min((open, high, low, close, volume_base, volume_quote), message_id) AS r
  FROM ok GROUP BY symbol, ts
)
SELECT symbol, date_trunc('hour', ts) AS hour,
       arg_min(r[1], ts) AS open, max(r[2]) AS high, min(r[3]) AS low, arg_max(r[4], ts) AS close,
       sum(r[5]) AS volume_base, sum(r[6]) AS volume_quote, count(*) AS n_minutes
FROM firsts GROUP BY 1, 2
