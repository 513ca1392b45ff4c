WITH spans AS (
  SELECT cate_3_code, min(time_stamp)::DATE AS first_paid, max(time_stamp)::DATE AS last_paid,
    (max(max(time_stamp)) OVER ())::DATE - 60 AS horizon
  FROM user_pay JOIN shop_info USING (shop_id)
  WHERE user_id IS NOT NULL AND time_stamp IS NOT NULL
  GROUP BY cate_3_code, shop_id, user_id
), stays AS (
  SELECT cate_3_code, (least(last_paid, horizon) - first_paid) // 7 AS weeks, last_paid < horizon AS is_lost
  FROM spans
  WHERE first_paid < horizon
), weekly AS (
  SELECT cate_3_code, weeks, (sum(count(*)) OVER (PARTITION BY cate_3_code ORDER BY weeks DESC))::BIGINT AS at_risk,
    count(*) FILTER (is_lost) AS lost
  FROM stays
  GROUP BY cate_3_code, weeks
)
SELECT *, product(1 - lost / at_risk) OVER (PARTITION BY cate_3_code ORDER BY weeks) AS survival
FROM weekly
