WITH pairs AS (
  SELECT shop_id, user_id, count(*) AS payments, sum(count(*)) OVER (PARTITION BY shop_id) AS shop_payments
  FROM user_pay GROUP BY shop_id, user_id
)
SELECT shop_id, row_number() OVER (PARTITION BY shop_id ORDER BY payments DESC, user_id)::INTEGER AS place,
  user_id, payments, per_pay * payments AS spend, payments / shop_payments AS payment_share
FROM pairs JOIN shop_info USING (shop_id)
WHERE user_id IS NOT NULL
QUALIFY place <= 3
