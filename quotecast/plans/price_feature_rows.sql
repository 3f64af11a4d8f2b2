-- 15-input lagged price rows (row offsets per symbol) with the next close.
WITH typed AS (
  SELECT line_no, symbol,
         CAST(try_strptime(regexp_extract(date_text, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) (0?[1-9]|1[0-2])-(AM|PM)$', 1), '%Y-%m-%d') AS TIMESTAMP)
           + to_hours(TRY_CAST(regexp_extract(date_text, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) (0?[1-9]|1[0-2])-(AM|PM)$', 2) AS INTEGER) % 12
                      + CASE WHEN regexp_extract(date_text, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) (0?[1-9]|1[0-2])-(AM|PM)$', 3) = 'PM' THEN 12 ELSE 0 END) AS ts,
         open, high, low, close, volume_base, volume_quote
  FROM hourly_quotes
  WHERE regexp_full_match(date_text, '([0-9]{4}-[0-9]{2}-[0-9]{2}) (0?[1-9]|1[0-2])-(AM|PM)')
),
bars AS (SELECT * FROM typed WHERE ts IS NOT NULL),
complete AS (
  SELECT line_no, symbol, ts, open, high, low, close,
         CASE WHEN volume_base > 0 THEN volume_quote / volume_base
              WHEN volume_base = 0 AND volume_quote = 0 THEN 0.0 END AS vwap
  FROM bars
  WHERE symbol IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
    AND close IS NOT NULL AND volume_base IS NOT NULL AND volume_quote IS NOT NULL
),
usable AS (SELECT * FROM complete WHERE vwap IS NOT NULL),
lagged AS (
  SELECT *,
    row_number() OVER w AS rn,
    lag(open, 1) OVER w AS open_lag_1, lag(open, 2) OVER w AS open_lag_2,
    lag(high, 1) OVER w AS high_lag_1, lag(high, 2) OVER w AS high_lag_2,
    lag(low, 1) OVER w AS low_lag_1, lag(low, 2) OVER w AS low_lag_2,
    lag(close, 1) OVER w AS close_lag_1, lag(close, 2) OVER w AS close_lag_2,
    lag(vwap, 1) OVER w AS vwap_lag_1, lag(vwap, 2) OVER w AS vwap_lag_2,
    lead(close, 1) OVER w AS next_close
  FROM usable
  WINDOW w AS (PARTITION BY symbol ORDER BY ts, line_no)
),
features AS (
  SELECT line_no, symbol, ts, open, high, low, close, vwap,
         open_lag_1, open_lag_2, high_lag_1, high_lag_2, low_lag_1, low_lag_2,
         close_lag_1, close_lag_2, vwap_lag_1, vwap_lag_2, next_close
  FROM lagged WHERE rn > 2 AND next_close IS NOT NULL
)
SELECT * FROM features
