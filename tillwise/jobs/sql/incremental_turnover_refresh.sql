SELECT shop_id, time_stamp::DATE AS pay_date, count(*) AS payments, count(DISTINCT user_id) AS payers,
  per_pay * count(*) AS turnover, max(load_date) AS last_load
FROM user_pay JOIN shop_info USING (shop_id)
WHERE time_stamp IS NOT NULL
GROUP BY shop_id, pay_date, per_pay
