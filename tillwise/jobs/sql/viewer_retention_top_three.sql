WITH leaders AS (
  SELECT shop_id FROM user_pay JOIN shop_info USING (shop_id)
  GROUP BY shop_id, per_pay
  HAVING count(time_stamp) > 0
  ORDER BY per_pay * count(*) / count(DISTINCT time_stamp::DATE) DESC NULLS LAST, shop_id
  LIMIT 3
), visits AS (
  SELECT DISTINCT shop_id, user_id, time_stamp::DATE AS view_date
  FROM user_view JOIN shop_info USING (shop_id)
  WHERE user_id IS NOT NULL AND time_stamp IS NOT NULL
), calendar AS (
  SELECT shop_id, DATE '2016-10-01' + n::INTEGER AS view_date FROM leaders, range(31) AS offsets(n)
), counts AS (
  SELECT c.shop_id, c.view_date, count(base.user_id) AS base_users, count(back.user_id) AS retained_users
  FROM calendar c
  LEFT JOIN visits base ON base.shop_id = c.shop_id AND base.view_date = DATE '2016-10-01'
  LEFT JOIN visits back ON back.shop_id = c.shop_id AND back.user_id = base.user_id AND back.view_date = c.view_date
  GROUP BY ALL
)
SELECT *, 100 * retained_users / nullif(base_users, 0) AS retention_pct, 100 - retention_pct AS churn_pct
FROM counts
