WITH paid AS (
  SELECT cate_3_code, user_id, per_pay, date_trunc('month', time_stamp)::DATE AS paid_in,
    min(paid_in) OVER (PARTITION BY cate_3_code, user_id) AS cohort_month
  FROM user_pay JOIN shop_info USING (shop_id)
  WHERE user_id IS NOT NULL AND time_stamp IS NOT NULL AND cate_3_code IS NOT NULL
), cohorts AS (
  SELECT cate_3_code, cohort_month, count(DISTINCT user_id) AS cohort_users FROM paid GROUP BY ALL
)
SELECT cate_3_code, cohort_month, date_diff('month', cohort_month, paid_in)::INTEGER AS months_since,
  cohort_users, count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) / cohort_users AS retention,
  coalesce(sum(per_pay), 0)::BIGINT AS turnover
FROM paid JOIN cohorts USING (cate_3_code, cohort_month)
GROUP BY cate_3_code, cohort_month, months_since, cohort_users
