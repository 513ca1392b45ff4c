WITH fields AS (
  SELECT *,
    string_split(line, ',') AS pieces,
    trim(pieces[1], ' ' || chr(13)) AS user_text,
    trim(pieces[2], ' ' || chr(13)) AS shop_text,
    trim(pieces[3], ' ' || chr(13)) AS time_text
  FROM event_lines
), judged AS (
  SELECT *,
    CASE
      WHEN feed NOT IN ('pay', 'view') THEN 'bad_feed'
      WHEN line IS NULL OR len(pieces) <> 3 THEN 'bad_shape'
      WHEN NOT regexp_full_match(user_text, '|\\N|[0-9]{1,18}') THEN 'bad_user'
      WHEN NOT regexp_full_match(shop_text, '|\\N|[0-9]{1,18}') THEN 'bad_shop'
      WHEN time_text IN ('', '\N') THEN 'ok'
      WHEN length(time_text) = 19 AND time_text >= '1900'
        AND strftime(try_cast(time_text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = time_text THEN 'ok'
      ELSE 'bad_time'
    END AS status
  FROM fields
)
SELECT line_id, feed, status,
  CASE WHEN status = 'ok' THEN try_cast(user_text AS BIGINT) END AS user_id,
  CASE WHEN status = 'ok' THEN try_cast(shop_text AS BIGINT) END AS shop_id,
  CASE WHEN status = 'ok' THEN try_cast(time_text AS TIMESTAMP) END AS time_stamp
FROM judged
