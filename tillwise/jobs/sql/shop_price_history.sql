WITH edits AS (
  SELECT shop_id, changed_at, CASE WHEN NOT is_deleted THEN per_pay END AS price
  FROM shop_changes
  QUALIFY row_number() OVER (PARTITION BY shop_id, changed_at ORDER BY change_id DESC) = 1
), turns AS (
  SELECT * FROM (SELECT * FROM edits UNION ALL SELECT shop_id, NULL, per_pay FROM shop_info)
  QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY shop_id ORDER BY changed_at NULLS FIRST)
), periods AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY shop_id ORDER BY changed_at NULLS FIRST) AS valid_to FROM turns
)
SELECT shop_id, row_number() OVER (PARTITION BY shop_id ORDER BY changed_at NULLS FIRST)::INTEGER AS period_no,
  price AS per_pay, changed_at AS valid_from, valid_to
FROM periods
WHERE price IS NOT NULL
