WITH paid AS (
  SELECT shop_id, count(*) AS payments, per_pay * count(*) AS turnover,
    count(DISTINCT time_stamp::DATE) AS pay_days
  FROM user_pay JOIN shop_info USING (shop_id)
  GROUP BY shop_id, per_pay
), seen AS (
  SELECT shop_id, count(DISTINCT time_stamp::DATE) AS dates FROM user_view GROUP BY ALL
)
SELECT paid.*, coalesce(dates, 0) AS view_days,
  turnover / nullif(pay_days, 0) AS per_pay_day, turnover / nullif(dates, 0) AS per_view_day
FROM paid LEFT JOIN seen USING (shop_id)
