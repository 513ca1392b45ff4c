SELECT shop_id, user_id, count(*) AS payments, per_pay * count(*) AS spend
FROM user_pay JOIN shop_info USING (shop_id)
WHERE user_id IS NOT NULL
GROUP BY shop_id, user_id, per_pay
