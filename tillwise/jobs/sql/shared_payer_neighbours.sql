WITH ties AS (
  SELECT DISTINCT user_id, shop_id FROM user_pay JOIN shop_info USING (shop_id) WHERE user_id IS NOT NULL
), sizes AS (
  SELECT shop_id, count(*) AS payers FROM ties GROUP BY ALL
), overlap AS (
  SELECT a.shop_id, b.shop_id AS other_shop_id, count(*) AS shared_payers,
    size_a.payers + size_b.payers - count(*) AS either
  FROM ties a
  JOIN ties b ON a.user_id = b.user_id AND a.shop_id <> b.shop_id
  JOIN sizes size_a ON size_a.shop_id = a.shop_id
  JOIN sizes size_b ON size_b.shop_id = b.shop_id
  GROUP BY a.shop_id, b.shop_id, size_a.payers, size_b.payers
)
SELECT shop_id,
  row_number() OVER (PARTITION BY shop_id ORDER BY shared_payers / either DESC, other_shop_id)::INTEGER AS place,
  other_shop_id, shared_payers, shared_payers / either AS similarity
FROM overlap
QUALIFY place <= 5
