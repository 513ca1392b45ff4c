WITH activity AS (
  SELECT *, true AS is_payment FROM user_pay
  UNION ALL
  SELECT *, false FROM user_view
), daily AS (
  SELECT shop_id, time_stamp::DATE AS event_date,
    count(*) FILTER (is_payment AND load_date <= DATE '2016-10-31') AS payments_before,
    count(*) FILTER (is_payment) AS payments_after,
    count(*) FILTER (NOT is_payment AND load_date <= DATE '2016-10-31') AS views_before,
    count(*) FILTER (NOT is_payment) AS views_after
  FROM activity
  WHERE date_trunc('month', time_stamp)::DATE = DATE '2016-10-01'
  GROUP BY ALL
)
SELECT daily.*,
  CASE WHEN payments_before = 0 AND views_before = 0 THEN 'new' ELSE 'revised' END AS change_kind,
  per_pay * (payments_after - payments_before) AS turnover_added
FROM daily JOIN shop_info USING (shop_id)
WHERE payments_before <> payments_after OR views_before <> views_after
