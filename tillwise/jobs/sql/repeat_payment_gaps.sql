WITH visits AS (
  SELECT DISTINCT shop_id, user_id, time_stamp::DATE AS paid_on
  FROM user_pay JOIN shop_info USING (shop_id) WHERE user_id IS NOT NULL AND time_stamp IS NOT NULL
), spaced AS (
  SELECT *, (paid_on - lag(paid_on) OVER (PARTITION BY shop_id, user_id ORDER BY paid_on))::INTEGER AS gap
  FROM visits
), per_shop AS (
  SELECT shop_id, count(DISTINCT user_id) AS payers, count(DISTINCT user_id) FILTER (gap > 0) AS repeat_payers,
    count(gap) AS gaps, avg(gap) AS mean_gap, list(gap ORDER BY gap) FILTER (gap > 0) AS ascending
  FROM spaced GROUP BY shop_id
)
SELECT * EXCLUDE (ascending), ascending[(gaps + 1) // 2] AS median_gap, ascending[(9 * gaps + 9) // 10] AS p90_gap
FROM per_shop
