WITH leaders AS (
  SELECT shop_id, per_pay * payments AS turnover, view_days, per_pay * payments / view_days AS per_view_day
  FROM shop_info
  JOIN (SELECT shop_id, count(*) AS payments FROM user_pay GROUP BY ALL) USING (shop_id)
  JOIN (SELECT shop_id, count(DISTINCT time_stamp::DATE) AS view_days FROM user_view GROUP BY ALL) USING (shop_id)
  WHERE view_days > 0
  ORDER BY per_view_day DESC NULLS LAST, shop_id
  LIMIT 3
)
SELECT row_number() OVER (ORDER BY per_view_day DESC NULLS LAST, shop_id)::INTEGER AS place, * FROM leaders
