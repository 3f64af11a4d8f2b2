-- Export lines that ingestion leaves out, with the reason.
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
SELECT q.line_no, q.date_text, q.symbol,
       CASE WHEN q.date_text = 'Date' THEN 'header' WHEN q.symbol IS NULL THEN 'banner' ELSE 'bad_time' END AS reason
FROM hourly_quotes q ANTI JOIN bars b ON q.line_no = b.line_no
