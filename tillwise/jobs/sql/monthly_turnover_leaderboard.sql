WITH months AS (
  SELECT date_trunc('month', time_stamp)::DATE AS month_start, shop_id, per_pay * count(*) AS turnover,
    count(DISTINCT time_stamp::DATE) AS pay_days
  FROM user_pay JOIN shop_info USING (shop_id)
  WHERE time_stamp IS NOT NULL AND per_pay IS NOT NULL
  GROUP BY month_start, shop_id, per_pay
), ranked AS (
  SELECT month_start,
    row_number() OVER (PARTITION BY month_start ORDER BY turnover / pay_days DESC, shop_id) AS place,
    shop_id, turnover, pay_days, turnover / pay_days AS daily_turnover
  FROM months
)
SELECT ranked.*, earlier.place AS previous_place
FROM ranked
LEFT JOIN ranked earlier
  ON earlier.shop_id = ranked.shop_id AND earlier.month_start = ranked.month_start - INTERVAL 1 MONTH
WHERE ranked.place <= 10
