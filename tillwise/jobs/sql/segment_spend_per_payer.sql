WITH shops AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(city_code, ' '), '[0-9]{1,9}')
         THEN CAST(trim(city_code, ' ') AS INTEGER) END AS city_number
  FROM shop_info
)
SELECT shop_id, city_name, cate_3_name, per_pay, score, count(*) AS payments, count(DISTINCT user_id) AS payers,
  per_pay * count(*) / nullif(count(DISTINCT user_id), 0) AS avg_spend
FROM shops JOIN user_pay USING (shop_id)
WHERE cate_3_code = 1 AND city_number IN (10, 20, 21, 755)
GROUP BY shop_id, city_name, cate_3_name, per_pay, score
