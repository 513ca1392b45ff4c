WITH leaders AS (
  SELECT shop_id, per_pay * payments AS turnover, view_days, per_pay * payments / view_days AS per_view_day
  FROM shop_info
  JOIN (SELECT shop_id, count(*) AS payments FROM user_pay GROUP BY ALL) USING (shop_id)
  JOIN (SELECT shop_id, count(DISTINCT time_stamp::DATE) AS view_days FROM user_view GROUP BY ALL) USING (shop_id)
  WHERE view_days > 0
  ORDER BY per_view_day DESC NULLS LAST, shop_id
  LIMIT 3
), daily AS (
  SELECT shop_id, time_stamp::DATE AS pay_date, count(*) AS payments
  FROM user_pay JOIN leaders USING (shop_id)
  WHERE date_trunc('month', time_stamp)::DATE = DATE '2016-10-01'
  GROUP BY ALL
)
SELECT shop_id AS shopid, daily.pay_date AS watchtime, daily.payments AS watchusers,
  ((daily.payments / base.payments) * 100)::VARCHAR || '%' AS retentionrate
FROM daily JOIN daily base USING (shop_id)
WHERE base.pay_date = DATE '2016-10-01'
