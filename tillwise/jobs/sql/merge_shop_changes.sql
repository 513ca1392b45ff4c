WITH deciding AS (
  SELECT * FROM shop_changes
  QUALIFY row_number() OVER (PARTITION BY shop_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT shop_id, city_code, city_name, per_pay, score, cate_3_code, cate_3_name, change_id AS last_change_id
FROM deciding WHERE NOT is_deleted
UNION ALL
SELECT shop_id, city_code, city_name, per_pay, score, cate_3_code, cate_3_name, NULL
FROM shop_info ANTI JOIN deciding USING (shop_id)
