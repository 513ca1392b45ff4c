WITH activity AS (
  SELECT *, true AS is_payment FROM user_pay
  UNION ALL
  SELECT *, false FROM user_view
), daily AS (
  SELECT shop_id, time_stamp::DATE AS event_date,
    count(*) FILTER (is_payment) AS payments, count(*) FILTER (NOT is_payment) AS views,
    count(DISTINCT user_id) FILTER (is_payment) AS payers,
    count(DISTINCT user_id) FILTER (NOT is_payment) AS viewers,
    count(DISTINCT user_id) AS users
  FROM activity WHERE time_stamp IS NOT NULL GROUP BY ALL
)
SELECT shop_id, event_date, payments, views, payers, viewers, payers + viewers - users AS viewing_payers,
  per_pay * payments AS turnover
FROM daily JOIN shop_info USING (shop_id)
