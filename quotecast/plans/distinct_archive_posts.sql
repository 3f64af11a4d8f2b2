-- Archive posts collapsed per (ts, tweet) with their line count and first line.
WITH posts AS (
  SELECT line_no, CAST(try_strptime(date_text, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS ts, tweet
  FROM post_archive
  WHERE tweet IS NOT NULL
    AND regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(date_text, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
SELECT min(line_no) AS first_line_no, ts, tweet, count(*) AS n_lines
FROM posts GROUP BY ts, tweet
