WITH chosen AS (
  SELECT shop_id FROM user_view JOIN shop_info USING (shop_id)
  GROUP BY shop_id ORDER BY count(*) DESC, shop_id LIMIT 50
)
SELECT shop_id, count(*) AS paycounts, count(DISTINCT user_id) AS paypersons,
  cate_3_name, city_name, per_pay, score,
  per_pay * count(*) / nullif(count(DISTINCT user_id), 0) AS avgpay
FROM chosen JOIN shop_info USING (shop_id) JOIN user_pay USING (shop_id)
GROUP BY shop_id, cate_3_name, city_name, per_pay, score
