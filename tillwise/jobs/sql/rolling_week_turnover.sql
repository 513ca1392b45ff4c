WITH paid AS (
  SELECT shop_id, user_id, time_stamp::DATE AS paid_on FROM user_pay WHERE time_stamp IS NOT NULL
), weeks AS (
  SELECT shop_id, paid_on + age::INTEGER AS pay_date, count(*) AS payments,
    count(DISTINCT paid_on) AS pay_days, count(DISTINCT user_id) AS payers
  FROM paid, range(7) AS ages(age)
  GROUP BY ALL
  HAVING min(age) = 0
)
SELECT weeks.*, per_pay * payments / pay_days AS daily_turnover,
  per_pay * payments / nullif(payers, 0) AS spend_per_payer
FROM weeks JOIN shop_info USING (shop_id)
