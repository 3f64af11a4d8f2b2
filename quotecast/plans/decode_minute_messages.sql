-- One typed minute bar per bar-pair message: prices of the later minute, volumes of the earlier one.
WITH t AS (SELECT message_id, msg_key, string_split(payload, ' ') AS tok FROM minute_messages),
n AS (
  SELECT message_id, msg_key,
    list_transform(tok, lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(x AS DOUBLE) END) AS v
  FROM t
),
b AS (
  SELECT message_id, msg_key AS symbol,
         CASE WHEN abs(v[8]) < 1e11 THEN to_timestamp(CAST(floor(v[8] / 60) * 60 AS BIGINT)) END AS ts,
         v[11] AS open, v[9] AS high, v[10] AS low, v[14] AS close,
         v[5] AS volume_base, v[6] AS volume_quote
  FROM n
)
SELECT message_id, symbol, CAST(ts AT TIME ZONE 'UTC' AS TIMESTAMP) AS ts, open, high, low, close, volume_base, volume_quote,
       CASE WHEN volume_base IS NULL OR volume_quote IS NULL THEN NULL
            WHEN volume_base > 0 THEN volume_quote / volume_base
            WHEN volume_base = 0 AND volume_quote = 0 THEN 0.0 END AS vwap
FROM b
