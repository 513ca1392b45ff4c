WITH spend AS (
  SELECT shop_id,
    CAST(sum(sent) AS BIGINT) AS payments,
    count(user_id) AS payers,
    CAST(per_pay * sum(sent) AS DOUBLE) / nullif(count(user_id), 0) AS avg_spend,
    max(per_pay * own) AS max_spend
  FROM (SELECT shop_id, user_id, count(*) AS sent, count(user_id) AS own FROM user_pay GROUP BY ALL)
  JOIN shop_info USING (shop_id)
  GROUP BY shop_id, per_pay
), indexed AS (
  SELECT w::INTEGER AS score_weight, cate_3_code, shop_id,
    (w / 10) * (score / 5) + ((10 - w) / 10) * (avg_spend / nullif(max_spend, 0)) AS unrounded,
    round(unrounded::VARCHAR::DECIMAL(38, 24), 2)::DOUBLE AS popularity
  FROM spend JOIN shop_info USING (shop_id), range(11) AS weights(w)
  WHERE cate_3_code IS NOT NULL
)
SELECT score_weight, cate_3_code,
  row_number() OVER (
    PARTITION BY score_weight, cate_3_code ORDER BY popularity DESC NULLS LAST, shop_id
  )::INTEGER AS place,
  shop_id, popularity
FROM indexed
QUALIFY place <= 5
