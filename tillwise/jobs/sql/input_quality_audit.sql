WITH activity AS (
  SELECT 'user_pay' AS source, * FROM user_pay
  UNION ALL
  SELECT 'user_view', * FROM user_view
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY source, user_id, shop_id, time_stamp ORDER BY load_date) AS nth
  FROM activity
)
SELECT source, load_date, count(*) AS row_count,
  count(*) FILTER (user_id IS NULL) AS null_users,
  count(*) FILTER (e.shop_id IS NULL) AS null_shops,
  count(*) FILTER (time_stamp IS NULL) AS null_times,
  count(e.shop_id) FILTER (s.shop_id IS NULL) AS unlisted,
  count(s.shop_id) FILTER (per_pay IS NULL OR per_pay <= 0) AS unpriced,
  count(e.shop_id) FILTER (nth > 1 AND user_id IS NOT NULL AND time_stamp IS NOT NULL) AS repeats
FROM numbered e LEFT JOIN shop_info s ON s.shop_id = e.shop_id
GROUP BY source, load_date
