WITH crawlers AS (
  SELECT DISTINCT user_id, true AS crawls FROM user_view
  WHERE user_id IS NOT NULL AND time_stamp IS NOT NULL
  GROUP BY user_id, time_stamp::DATE HAVING count(DISTINCT shop_id) >= 20
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, shop_id, time_stamp) AS nth FROM user_view
), counts AS (
  SELECT shop_id, count(*) AS raw_views, count(crawls) AS crawler_views,
    count(*) FILTER (crawls IS NULL AND (nth = 1 OR user_id IS NULL OR time_stamp IS NULL)) AS clean_views
  FROM numbered JOIN shop_info USING (shop_id) LEFT JOIN crawlers USING (user_id)
  GROUP BY ALL
)
SELECT shop_id, row_number() OVER (ORDER BY clean_views DESC, shop_id) AS place,
  row_number() OVER (ORDER BY raw_views DESC, shop_id) AS raw_place, raw_views, crawler_views, clean_views
FROM counts
QUALIFY place <= 50
