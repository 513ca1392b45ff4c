WITH RECURSIVE ties AS (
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
), linked AS (
  SELECT shop_id, other_shop_id FROM overlap WHERE shared_payers >= 3 AND shared_payers * 10 >= either
), reach AS (
  SELECT shop_id, shop_id AS reached FROM shop_info
  UNION
  SELECT reach.shop_id, linked.other_shop_id FROM reach JOIN linked ON linked.shop_id = reach.reached
)
SELECT shop_id, min(reached) AS area_id, count(*) AS area_shops,
  (SELECT count(*) FROM linked WHERE linked.shop_id = reach.shop_id) AS links
FROM reach
GROUP BY shop_id
