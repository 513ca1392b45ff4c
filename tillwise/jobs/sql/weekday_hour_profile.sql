WITH activity AS (
  SELECT *, true AS is_payment FROM user_pay
  UNION ALL
  SELECT *, false FROM user_view
), hourly AS (
  SELECT cate_3_code, isodow(time_stamp)::INTEGER AS day_of_week, hour(time_stamp)::INTEGER AS hour_of_day,
    count(*) FILTER (is_payment) AS payments, count(*) FILTER (NOT is_payment) AS views
  FROM activity JOIN shop_info USING (shop_id) WHERE time_stamp IS NOT NULL GROUP BY ALL
)
SELECT *,
  payments / nullif(sum(payments) OVER (PARTITION BY cate_3_code), 0) AS payment_share,
  views / nullif(sum(views) OVER (PARTITION BY cate_3_code), 0) AS view_share
FROM hourly
