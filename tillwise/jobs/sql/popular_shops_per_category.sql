WITH shops AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(city_code, ' '), '[0-9]{1,9}')
         THEN CAST(trim(city_code, ' ') AS INTEGER) END AS city_number
  FROM shop_info
), spend AS (
  SELECT shop_id,
    CAST(sum(sent) AS BIGINT) AS payments,
    count(user_id) AS payers,
    CAST(per_pay * sum(sent) AS DOUBLE) / nullif(count(user_id), 0) AS avg_spend,
    max(per_pay * own) AS max_spend
  FROM (SELECT shop_id, user_id, count(*) AS sent, count(user_id) AS own FROM user_pay GROUP BY ALL)
  JOIN shop_info USING (shop_id)
  GROUP BY shop_id, per_pay
), indexed AS (
  -- Going through text rounds the number as it is written, not its binary value.
  SELECT *,
    0.7::DOUBLE * (score / 5) + 0.3::DOUBLE * (avg_spend / nullif(max_spend, 0)) AS unrounded,
    round(unrounded::VARCHAR::DECIMAL(38, 24), 2)::DOUBLE AS popularity
  FROM spend JOIN shops USING (shop_id)
)
SELECT cate_3_code,
  row_number() OVER (PARTITION BY cate_3_code ORDER BY popularity DESC NULLS LAST, shop_id)::INTEGER AS place,
  shop_id, city_name, cate_3_name, popularity
FROM indexed
WHERE cate_3_code IN (1, 2) AND city_number IN (10, 20, 21, 755)
QUALIFY place <= 5
