WITH shops AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(city_code, ' '), '[0-9]{1,9}')
         THEN CAST(trim(city_code, ' ') AS INTEGER) END AS city_number
  FROM shop_info
)
SELECT shop_id, city_number, city_name, per_pay, score, cate_3_code, cate_3_name,
  concat_ws(',',
    CASE WHEN city_number IS NULL THEN 'city' END,
    CASE WHEN per_pay IS NULL OR per_pay <= 0 THEN 'price' END,
    CASE WHEN score IS NULL OR score NOT BETWEEN 0 AND 5 THEN 'score' END,
    CASE WHEN cate_3_code IS NULL THEN 'category' END,
    CASE WHEN '' IN (trim(coalesce(city_name, ''), ' '), trim(coalesce(cate_3_name, ''), ' ')) THEN 'name' END
  ) AS faults
FROM shops
