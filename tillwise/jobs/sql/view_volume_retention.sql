WITH daily AS (
  SELECT shop_id, time_stamp::DATE AS view_date, count(*) AS views
  FROM user_view JOIN shop_info USING (shop_id)
  WHERE time_stamp::DATE BETWEEN DATE '2016-10-01' AND DATE '2016-10-31'
  GROUP BY ALL
)
SELECT daily.shop_id, daily.view_date, daily.views, daily.views / base.views * 100 AS retention_pct
FROM daily LEFT JOIN daily base ON base.shop_id = daily.shop_id AND base.view_date = DATE '2016-10-01'
