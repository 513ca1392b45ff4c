WITH seen AS (
  SELECT DISTINCT user_id, shop_id, time_stamp FROM user_view
  WHERE user_id IS NOT NULL AND shop_id IS NOT NULL AND time_stamp IS NOT NULL
), waits AS (
  SELECT v.shop_id, v.time_stamp, (epoch_us(min(p.time_stamp)) - epoch_us(v.time_stamp)) / 1e6 AS waited
  FROM seen v
  LEFT JOIN user_pay p ON p.user_id = v.user_id AND p.shop_id = v.shop_id
    AND p.time_stamp BETWEEN v.time_stamp AND v.time_stamp + INTERVAL 24 HOUR
  GROUP BY v.user_id, v.shop_id, v.time_stamp
)
SELECT shop_id, date_trunc('month', time_stamp)::DATE AS month_start, count(*) AS views,
  count(waited) AS converted, count(waited) / count(*) AS conversion, avg(waited) AS mean_wait_seconds
FROM waits JOIN shop_info USING (shop_id)
GROUP BY shop_id, month_start
