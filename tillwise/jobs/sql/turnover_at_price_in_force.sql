WITH edits AS (
  SELECT shop_id, changed_at, CASE WHEN NOT is_deleted THEN per_pay END AS price
  FROM shop_changes
  QUALIFY row_number() OVER (PARTITION BY shop_id, changed_at ORDER BY change_id DESC) = 1
), priced AS (
  SELECT p.shop_id, time_stamp, s.per_pay, CASE WHEN e.shop_id IS NULL THEN s.per_pay ELSE e.price END AS price
  FROM (SELECT * FROM user_pay WHERE shop_id IS NOT NULL AND time_stamp IS NOT NULL) p
  ASOF LEFT JOIN edits e ON e.shop_id = p.shop_id AND p.time_stamp >= e.changed_at
  LEFT JOIN shop_info s ON s.shop_id = p.shop_id
)
SELECT shop_id, date_trunc('month', time_stamp)::DATE AS month_start, count(*) AS payments,
  count(*) - count(price) AS unpriced, coalesce(sum(price), 0)::BIGINT AS turnover,
  per_pay * count(*) AS list_turnover
FROM priced
GROUP BY shop_id, month_start, per_pay
