WITH earners AS (
  SELECT shop_id, cate_3_code, per_pay * count(*) AS turnover,
    IF(regexp_full_match(trim(city_code, ' '), '[0-9]{1,9}'), try_cast(city_code AS INT), NULL) AS city_number
  FROM user_pay JOIN shop_info USING (shop_id)
  WHERE per_pay > 0
  GROUP BY shop_id, city_code, cate_3_code, per_pay
)
SELECT city_number, cate_3_code, row_number() OVER (market ORDER BY turnover DESC, shop_id) AS place, shop_id, turnover,
  count(*) OVER market AS market_shops, turnover / sum(turnover) OVER market AS market_share
FROM earners
WHERE city_number IS NOT NULL AND cate_3_code IS NOT NULL
WINDOW market AS (PARTITION BY city_number, cate_3_code)
