-- Per symbol: span, lines, distinct hours, missing, tied and conflicting hours.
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
per_hour AS (
  SELECT symbol, ts, count(*) AS n,
         count(DISTINCT (open, high, low, close, volume_base, volume_quote)) AS versions
  FROM bars WHERE symbol IS NOT NULL GROUP BY 1, 2
)
SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts,
       CAST(sum(n) AS BIGINT) AS n_lines, CAST(count(*) AS BIGINT) AS n_hours,
       CAST(date_diff('hour', min(ts), max(ts)) + 1 - count(*) AS BIGINT) AS missing_hours,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS tied_hours,
       CAST(count(*) FILTER (WHERE versions > 1) AS BIGINT) AS conflicting_hours
FROM per_hour GROUP BY 1
