WITH seen AS (
  SELECT shop_id, time_stamp::DATE AS view_date, load_date
  FROM user_view JOIN shop_info USING (shop_id) WHERE time_stamp IS NOT NULL
), earlier AS (
  SELECT shop_id, view_date, count(*) AS views FROM seen WHERE load_date <= DATE '2016-10-31' GROUP BY ALL
), later AS (
  SELECT shop_id, view_date, count(*) AS views FROM seen GROUP BY ALL
), held AS (
  SELECT unnest(['overwrite', 'append']) AS save_mode, * FROM later
  UNION ALL
  SELECT unnest(['append', 'ignore', 'error']), * FROM earlier
)
SELECT save_mode, shop_id, count(*) AS stored_rows, sum(views)::BIGINT AS views, save_mode = 'error' AS refused
FROM held
GROUP BY save_mode, shop_id
