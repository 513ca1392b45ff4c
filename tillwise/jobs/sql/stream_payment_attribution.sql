WITH paid AS (
  SELECT DISTINCT user_id, shop_id, time_stamp FROM user_pay
  WHERE user_id IS NOT NULL AND shop_id IS NOT NULL AND time_stamp IS NOT NULL
), seen AS (
  SELECT DISTINCT user_id, shop_id, time_stamp FROM user_view
  WHERE user_id IS NOT NULL AND shop_id IS NOT NULL AND time_stamp IS NOT NULL
)
SELECT p.user_id, p.shop_id, p.time_stamp AS pay_time,
  count(v.time_stamp) AS views_before, max(v.time_stamp) AS last_view_time
FROM paid p
LEFT JOIN seen v ON v.user_id = p.user_id AND v.shop_id = p.shop_id
  AND v.time_stamp BETWEEN p.time_stamp - INTERVAL 60 MINUTE AND p.time_stamp
GROUP BY ALL
