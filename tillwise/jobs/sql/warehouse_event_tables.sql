WITH activity AS (
  SELECT 'user_pay' AS source, * FROM user_pay
  UNION ALL
  SELECT 'user_view', * FROM user_view
)
SELECT source, coalesce(strftime(time_stamp, '%Y-%m'), 'undated') AS event_month, count(*) AS row_count,
  count(DISTINCT shop_id) AS shops, count(DISTINCT user_id) AS users,
  min(time_stamp) AS first_time, max(time_stamp) AS last_time
FROM activity
GROUP BY ALL
