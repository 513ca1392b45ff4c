WITH activity AS (
  SELECT *, true AS is_payment FROM user_pay
  UNION ALL
  SELECT *, false FROM user_view
)
SELECT shop_id, count(*) FILTER (is_payment) AS payments, count(*) FILTER (NOT is_payment) AS views,
  count(DISTINCT user_id) AS users, min(time_stamp) AS first_seen, max(time_stamp) AS last_seen,
  shop_id IN (SELECT shop_id FROM shop_changes) AS has_change
FROM activity
WHERE shop_id IS NOT NULL AND shop_id NOT IN (SELECT shop_id FROM shop_info)
GROUP BY shop_id
