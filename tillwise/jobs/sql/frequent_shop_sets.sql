WITH RECURSIVE ties AS (
  SELECT DISTINCT user_id, shop_id FROM user_pay JOIN shop_info USING (shop_id) WHERE user_id IS NOT NULL
), sized AS (
  SELECT *, count(*) OVER (PARTITION BY shop_id) AS payers FROM ties
), held AS (
  SELECT user_id, [shop_id] AS members, payers AS largest FROM sized
  UNION ALL
  SELECT user_id, list_append(members, shop_id), greatest(largest, payers)
  FROM held JOIN sized USING (user_id)
  WHERE shop_id > members[-1]
  QUALIFY count(*) OVER (PARTITION BY members, shop_id) >= 10
)
SELECT array_to_string(members, ',') AS shop_ids, len(members)::INTEGER AS set_size, count(*) AS users,
  count(*) / largest AS all_confidence
FROM held
WHERE len(members) > 1
GROUP BY members, largest
