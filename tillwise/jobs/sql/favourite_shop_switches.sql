WITH favourites AS (
  SELECT user_id, date_trunc('month', time_stamp) AS month_start, shop_id
  FROM user_pay JOIN shop_info USING (shop_id)
  WHERE user_id IS NOT NULL AND time_stamp IS NOT NULL
  GROUP BY user_id, month_start, shop_id
  QUALIFY row_number() OVER (PARTITION BY user_id, month_start ORDER BY count(*) DESC, shop_id) = 1
), moves AS (
  SELECT earlier.shop_id, later.shop_id AS next_id
  FROM favourites earlier
  JOIN favourites later ON later.user_id = earlier.user_id
    AND later.month_start = earlier.month_start + INTERVAL 1 MONTH
), rivals AS (
  SELECT shop_id, next_id AS main_rival_id, count(*) AS taken
  FROM moves
  WHERE next_id <> shop_id
  GROUP BY shop_id, next_id
  QUALIFY row_number() OVER (PARTITION BY shop_id ORDER BY count(*) DESC, next_id) = 1
)
SELECT shop_id, count(*) FILTER (next_id = shop_id) AS kept, count(*) FILTER (next_id <> shop_id) AS lost,
  main_rival_id, coalesce(taken, 0) AS lost_to_rival
FROM moves LEFT JOIN rivals USING (shop_id)
GROUP BY shop_id, main_rival_id, taken
