WITH closing AS (
  SELECT shop_id, changed_at::DATE AS change_date, IF(is_deleted, NULL, per_pay) AS new_price
  FROM shop_changes
  QUALIFY row_number() OVER (PARTITION BY shop_id, change_date ORDER BY changed_at DESC, change_id DESC) = 1
  UNION ALL
  SELECT shop_id, NULL, per_pay FROM shop_info
), moves AS (
  SELECT *, lag(new_price) OVER (PARTITION BY shop_id ORDER BY change_date NULLS FIRST) AS old_price
  FROM closing
  QUALIFY change_date IS NOT NULL AND old_price IS DISTINCT FROM new_price
), observed AS (
  SELECT DISTINCT time_stamp::DATE AS day FROM user_pay
), counted AS (
  SELECT m.shop_id, change_date, old_price, new_price,
    count(*) FILTER (time_stamp::DATE < change_date) AS payments_before,
    count(*) FILTER (time_stamp::DATE > change_date) AS payments_after
  FROM moves m
  LEFT JOIN user_pay p ON p.shop_id = m.shop_id AND time_stamp::DATE BETWEEN change_date - 14 AND change_date + 14
  WHERE old_price > 0 AND new_price > 0
  GROUP BY ALL
), compared AS (
  SELECT shop_id, change_date, shop_id IN (SELECT shop_id FROM shop_info) AS is_listed, old_price, new_price,
    (SELECT count(*) FROM observed WHERE change_date - day BETWEEN 1 AND 14) AS days_before, payments_before,
    (SELECT count(*) FROM observed WHERE day - change_date BETWEEN 1 AND 14) AS days_after, payments_after,
    EXISTS (FROM moves m WHERE m.shop_id = c.shop_id AND abs(m.change_date - c.change_date) BETWEEN 1 AND 14)
      AS has_overlap
  FROM counted c
), rates AS (
  SELECT *, payments_before / nullif(days_before, 0) AS rate_before,
    payments_after / nullif(days_after, 0) AS rate_after
  FROM compared
)
SELECT * EXCLUDE (rate_before, rate_after), (rate_after - rate_before) / nullif(rate_after + rate_before, 0)
  / ((new_price - old_price) / (new_price::BIGINT + old_price)) AS elasticity
FROM rates
