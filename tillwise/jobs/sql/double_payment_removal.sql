WITH judged AS (
  SELECT shop_id,
    user_id IS NOT NULL AND time_stamp <= lag(time_stamp)
      OVER (PARTITION BY user_id, shop_id ORDER BY time_stamp, load_date) + INTERVAL 60 SECOND AS is_double
  FROM user_pay
), counts AS (
  SELECT shop_id, count(*) AS payments, count(*) FILTER (is_double) AS doubles FROM judged GROUP BY ALL
)
SELECT shop_id, payments, doubles, payments - doubles AS kept, per_pay * doubles AS excess_turnover
FROM counts JOIN shop_info USING (shop_id)
