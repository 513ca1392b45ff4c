WITH marked AS (
  SELECT *,
    time_stamp > lag(time_stamp) OVER (PARTITION BY user_id ORDER BY time_stamp) + INTERVAL 30 MINUTE AS opens
  FROM user_view WHERE user_id IS NOT NULL AND time_stamp IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY time_stamp) AS nth FROM marked
)
SELECT user_id, min(time_stamp) AS session_start, max(time_stamp) AS session_end,
  count(*) AS views, count(DISTINCT shop_id) AS shops
FROM numbered
GROUP BY user_id, nth
