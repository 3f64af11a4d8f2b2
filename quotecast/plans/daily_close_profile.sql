-- Mean close per symbol and day over typed bars with a symbol; ordered by symbol, then day.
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
SELECT symbol, date_trunc('day', ts) AS day, avg(close) AS avg_close
FROM bars WHERE symbol IS NOT NULL
GROUP BY 1, 2
ORDER BY 1, 2
