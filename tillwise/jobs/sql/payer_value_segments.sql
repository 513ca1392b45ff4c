WITH users AS (
  SELECT user_id, (max(max(time_stamp::DATE)) OVER () - max(time_stamp::DATE))::INTEGER AS recency_days,
    count(*) AS payments, coalesce(sum(per_pay), 0)::BIGINT AS spend
  FROM user_pay JOIN shop_info USING (shop_id)
  WHERE user_id IS NOT NULL AND time_stamp IS NOT NULL
  GROUP BY user_id
)
SELECT *,
  (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_grade,
  (1 + 5 * (rank() OVER (ORDER BY payments) - 1) // count(*) OVER ())::INTEGER AS frequency_grade,
  (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS spend_grade
FROM users
