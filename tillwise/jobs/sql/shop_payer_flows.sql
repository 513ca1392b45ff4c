WITH present AS (
  SELECT DISTINCT shop_id, user_id, date_trunc('month', time_stamp)::DATE AS month_start,
    min(month_start) OVER (PARTITION BY shop_id, user_id) AS first_month
  FROM user_pay JOIN shop_info USING (shop_id)
  WHERE user_id IS NOT NULL AND time_stamp IS NOT NULL
), carried AS (
  SELECT shop_id, user_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, true AS paid_before FROM present
)
SELECT shop_id, month_start, count(first_month) AS payers,
  count(*) FILTER (first_month = month_start) AS new_payers,
  count(first_month) FILTER (paid_before) AS retained,
  count(*) FILTER (first_month < month_start AND paid_before IS NULL) AS returned,
  count(*) FILTER (first_month IS NULL) AS lost
FROM present FULL JOIN carried USING (shop_id, user_id, month_start)
WHERE month_start <= (SELECT max(month_start) FROM present)
GROUP BY shop_id, month_start
