WITH RECURSIVE ties AS (
  SELECT DISTINCT user_id, shop_id FROM user_pay JOIN shop_info USING (shop_id) WHERE user_id IS NOT NULL
), peeled AS (
  -- Each pass keeps the ties whose two ends are strong enough, until a pass has dropped none.
  SELECT user_id, shop_id, 0 AS pass, -1::BIGINT AS size_before FROM ties
  UNION ALL
  SELECT user_id, shop_id, pass + 1, count(*) OVER () FROM peeled
  QUALIFY count(*) OVER (PARTITION BY user_id) >= 3 AND count(*) OVER (PARTITION BY shop_id) >= 10
    AND count(*) OVER () <> size_before
), core AS (
  SELECT user_id, shop_id, true AS inside FROM peeled QUALIFY count(*) OVER (PARTITION BY pass) = size_before
), ends AS (
  SELECT unnest(['user', 'shop']) AS member_kind, unnest([user_id, shop_id]) AS member_id, inside
  FROM ties LEFT JOIN core USING (user_id, shop_id)
)
SELECT member_kind, member_id, count(inside) AS core_ties, count(*) AS all_ties
FROM ends
GROUP BY ALL
HAVING count(inside) > 0
