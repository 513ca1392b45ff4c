WITH seen AS (
  SELECT DISTINCT user_id, shop_id, time_stamp FROM user_view
  WHERE user_id IS NOT NULL AND shop_id IS NOT NULL AND time_stamp IS NOT NULL
), steps AS (
  SELECT shop_id, time_stamp, lead(shop_id) OVER own AS next_shop_id, lead(time_stamp) OVER own AS next_time
  FROM seen JOIN shop_info USING (shop_id)
  WINDOW own AS (PARTITION BY user_id ORDER BY time_stamp, shop_id)
), counts AS (
  SELECT shop_id, next_shop_id, count(*) AS moves FROM steps
  WHERE next_shop_id <> shop_id AND next_time <= time_stamp + INTERVAL 30 MINUTE
  GROUP BY ALL
)
SELECT shop_id, row_number() OVER (PARTITION BY shop_id ORDER BY moves DESC, next_shop_id)::INTEGER AS place,
  next_shop_id, moves, moves / sum(moves) OVER (PARTITION BY shop_id) AS move_share
FROM counts
QUALIFY place <= 3
