WITH visits AS (
  SELECT DISTINCT shop_id, user_id, time_stamp::DATE AS view_date
  FROM user_view JOIN shop_info USING (shop_id)
  WHERE user_id IS NOT NULL AND time_stamp IS NOT NULL
), cohorts AS (
  SELECT shop_id, user_id, count(*) OVER (PARTITION BY shop_id) AS base_users
  FROM visits WHERE view_date = DATE '2016-10-01'
)
SELECT shop_id, view_date, base_users, count(*) AS retained_users, 100 * count(*) / base_users AS retention_pct
FROM cohorts JOIN visits USING (shop_id, user_id)
WHERE view_date BETWEEN DATE '2016-10-01' AND DATE '2016-10-31'
GROUP BY shop_id, view_date, base_users
