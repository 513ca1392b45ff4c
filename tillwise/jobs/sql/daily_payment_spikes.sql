WITH daily AS (
  SELECT shop_id, time_stamp::DATE AS pay_date, count(*) AS payments, count(DISTINCT user_id) AS payers
  FROM user_pay JOIN shop_info USING (shop_id) WHERE time_stamp IS NOT NULL GROUP BY ALL
), judged AS (
  SELECT d.shop_id, d.pay_date, d.payments, d.payers, min(e.pay_date) AS opened,
    coalesce(sum(e.payments) FILTER (d.pay_date - e.pay_date BETWEEN 1 AND 28), 0) AS recent
  FROM daily d JOIN daily e USING (shop_id)
  WHERE d.payments >= 10
  GROUP BY ALL
)
SELECT shop_id, pay_date, payments, payers, recent / 28 AS baseline, payments / nullif(recent / 28, 0) AS ratio
FROM judged
WHERE payments * 28 > 3 * recent AND pay_date - opened >= 28
