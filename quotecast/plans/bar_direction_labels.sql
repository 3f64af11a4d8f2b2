-- Up (1) or not up (0) per typed bar with an open and a close.
WITH typed AS (
  SELECT line_no, symbol,
         CAST(try_strptime(regexp_extract(date_text, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) (0?[1-9]|1[0-2])-(AM|PM)$', 1), '%Y-%m-%d') AS TIMESTAMP)
           + to_hours(TRY_CAST(regexp_extract(date_text, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) (0?[1-9]|1[0-2])-(AM|PM)$', 2) AS INTEGER) % 12
                      + CASE WHEN regexp_extract(date_text, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) (0?[1-9]|1[0-2])-(AM|PM)$', 3) = 'PM' THEN 12 ELSE 0 END) AS ts,
         open, high, low, close, volume_base, volume_quote
  FROM hourly_quotes
  WHERE regexp_full_match(date_text, '([0-9]{4}-[0-9]{2}-[0-9]{2}) (0?[1-9]|1[0-2])-(AM|PM)')
),
bars AS (SELECT * FROM typed WHERE ts IS NOT NULL)
SELECT line_no, symbol, ts, close - open AS delta,
       CAST(CASE WHEN close - open > 0 THEN 1 ELSE 0 END AS INTEGER) AS label
FROM bars WHERE open IS NOT NULL AND close IS NOT NULL
