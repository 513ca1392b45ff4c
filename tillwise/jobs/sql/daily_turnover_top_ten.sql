WITH totals AS (
  SELECT shop_id, per_pay * count(*) AS turnover, count(DISTINCT time_stamp::DATE) AS pay_days
  FROM user_pay JOIN shop_info USING (shop_id)
  GROUP BY shop_id, per_pay
  HAVING count(time_stamp) > 0
), averages AS (
  -- Whole hundredths, with halves away from zero.
  SELECT *, sign(turnover) * ((abs(turnover)::HUGEINT * 200 + pay_days) // (2 * pay_days)) / 100 AS per_day
  FROM totals
)
SELECT shop_id, turnover AS totalpays, pay_days AS transdayperyear, per_day AS avgpays
FROM averages
ORDER BY per_day DESC NULLS LAST, shop_id
LIMIT 10
