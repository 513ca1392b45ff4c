WITH shops AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(city_code, ' '), '[0-9]{1,9}')
         THEN CAST(trim(city_code, ' ') AS INTEGER) END AS city_number
  FROM shop_info
), activity AS (
  SELECT *, true AS is_payment FROM user_pay
  UNION ALL
  SELECT *, false FROM user_view
)
SELECT ['both', 'city', 'category', 'all'][grouping(city_number, cate_3_code) + 1] AS level,
  city_number, cate_3_code, count(DISTINCT shop_id) AS shops,
  count(*) FILTER (is_payment) AS payments, count(*) FILTER (NOT is_payment) AS views,
  count(DISTINCT user_id) FILTER (is_payment) AS payers,
  coalesce(sum(per_pay) FILTER (is_payment), 0)::BIGINT AS turnover
FROM shops LEFT JOIN activity USING (shop_id)
GROUP BY CUBE (city_number, cate_3_code)
HAVING count(*) > 0
