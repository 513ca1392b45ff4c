WITH activity AS (
  SELECT 'user_pay' AS source, * FROM user_pay
  UNION ALL
  SELECT 'user_view', * FROM user_view
), delays AS (
  SELECT source, (load_date - time_stamp::DATE)::INTEGER AS delay_days, count(*) AS row_count
  FROM activity WHERE time_stamp IS NOT NULL GROUP BY ALL
)
SELECT *,
  sum(row_count) OVER (PARTITION BY source ORDER BY delay_days)
    / sum(row_count) OVER (PARTITION BY source) AS arrived_share
FROM delays
