WITH months AS (
  SELECT shop_id, date_trunc('month', time_stamp)::DATE AS month_start, count(*) AS payments
  FROM user_pay WHERE time_stamp IS NOT NULL GROUP BY ALL
)
SELECT m.shop_id, m.month_start, per_pay * m.payments AS turnover,
  per_pay * coalesce(a.payments, 0) AS previous_month, per_pay * coalesce(b.payments, 0) AS previous_year,
  turnover / nullif(previous_month, 0) AS month_ratio, turnover / nullif(previous_year, 0) AS year_ratio
FROM months m
JOIN shop_info s ON s.shop_id = m.shop_id
LEFT JOIN months a ON a.shop_id = m.shop_id AND a.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN months b ON b.shop_id = m.shop_id AND b.month_start = m.month_start - INTERVAL 12 MONTH
